"""The purchase check and related analyses, implemented as DataFrame transformations.

"Local" is a business's own purchase register; "gov" is what its suppliers filed on the portal. A
supplier-month is the combination of one scope and one non-null gstin.
"""
