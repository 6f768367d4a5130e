"""The sales check and related analyses, implemented as DataFrame transformations.

"Local" is a business's own sales register; "gov" is what it filed on the portal.
"""
