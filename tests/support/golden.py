"""Golden ledgers small enough to reconcile by hand. Each supplier and each sale covers one rule."""

from tests.support.tables import parse_csv_rows

REGISTER = parse_csv_rows("""
    gstin,v_code,bill_no,invoice_date,taxable_value,cgst,sgst,igst
    A,PV,1,2022-04-01,1000.00,90,90,0
    B,PV,2,2022-04-02,1000.00,0,0,0
    C,PV,3,2022-04-03,500.00,45,45,0
    C,PR,4,2022-04-04,-200.00,-18,-18,0
    D,PV,5,2022-04-05,300.00,0,0,54
    D,PV,5,5/4/2022,300.00,0,0,54
    E,PV,6,2022-04-06,100.00,0,0,0
    E,PV,7,2022-04-07,100.00,0,0,0
    F,PV,8,2022-04-08,25.00,0,0,0
    F,PV,9,2022-04-09,35.00,0,0,0
    F,PV,10,2022-04-10,114.90,0,0,0
    G,PV,11,2022-04-11,400.00,36,36,0
    I,PV,12,2022-04-12,,0,0,0
    I,PV,13,2022-04-13,50.00,0,0,0
    J,PV,14,2022-04-14,100.00,0,0,0
    J,PV,15,2022-04-15,300.00,0,0,0
    ,PV,16,2022-04-16,999.00,0,0,0
""")
INVOICES = parse_csv_rows("""
    gstin,trade_name,invoice_no,doc_type,invoice_date,taxable_value,cgst,sgst,igst
    A,Alpha,a1,Regular,2022-04-01,1010.00,0,0,190
    B,Beta,b1/a-long-number,Regular,02/04/2022,1010.01,0,,0
    C,Gamma Old,c1,Regular,2022-04-03,500.00,45,45,0
    E,Epsilon,e1,Regular,2022-04-06,100.00,0,0,0
    F,Zeta,f1,Regular,2022-04-08,16.00,0,0,0
    F,Zeta,f2,Regular,2022-04-09,44.00,0,0,0
    F,Zeta,f3,Regular,2022-04-10,115.10,0,0,0
    F,Zeta,f4,Regular,2022-04-10,900.00,0,0,0
    G,Eta,g1,Regular,2022-04-11,400.00,10,10,0
    H,Theta,h1,Regular,2022-04-12,800.00,0,0,144
    I,Iota,i1,Regular,2022-04-12,,0,0,0
    J,Kappa,j1,Credit Note,2022-04-14,200.00,0,0,0
    J,,j2,Regular,2022-04-15,200.00,0,0,0
""")
NOTES = parse_csv_rows("""
    gstin,trade_name,invoice_no,doc_type,invoice_date,taxable_value,cgst,sgst,igst
    C,Gamma Mid,cn1,Credit Note,2022-04-04,200.00,18,18,0
    C,Gamma New,dn1,Debit Note,2022-04-05,70.00,0,0,0
""")
BOOKED_SALES = parse_csv_rows("""
    gstin,invoice_no,invoice_date,invoice_value,tax_rate,taxable_value
    A,S1,1-APR-22,118.00,18,100.00
    A,S2,04/02/2022,118.00,18,100.99
    A,S3,2022-04-03,118.00,18,99.99
    A,S4,2022-04-04,118.00,18,100.00
    ,S5,2022-04-05,118.00,18,100.00
    A,S6,2022-04-06,118.00,18,100.00
    A,S6,2022-04-06,118.00,18,100.00
    A,S7,2022-04-07,118.00,18,100.00
    A,S7,2022-04-07,118.00,18,100.00
    A,s9,2022-04-09,118.00,18,100.00
    A,S10,2022-04-10,-118.00,18,-100.99
""")
FILED_SALES = parse_csv_rows("""
    gstin,invoice_no,invoice_date,invoice_value,tax_rate,taxable_value
    A,S1,2022-04-01,118.00,18,100.00
    A,S2,2022-04-02,118.00,18,100.01
    A,S3,2022-04-03,118.00,18,100.00
    A,S4,2022-04-04,118.01,18,100.00
    ,S5,2022-04-05,118.00,18,100.00
    A,S6,2022-04-06,118.00,18,100.00
    ,S8,2022-04-08 09:30:00,118.00,18,100.00
    A,S9,2022-04-09,118.00,18,100.00
    A,S10,2022-04-10,-118.00,18,-100.00
""")

TABLES = {
    "purchase_register": REGISTER,
    "portal_invoices": INVOICES,
    "portal_notes": NOTES,
    "sales_register": BOOKED_SALES,
    "portal_sales": FILED_SALES,
}

FIRST_PURCHASE_BLOCK = """\
--------------------------------------------------
B - Beta
--------------------------------------------------
Local but not Gov -  1
02/04/2022 | PV/2       |    1000.00 |       0.00 |       0.00 |       0.00


Gov but not Local -  1
02/04/2022 | b1/a-long-number |    1010.01 |       0.00 |            |       0.00



--------------------------------------------------
C - Gamma New
"""

SALES_REPORT = """

----------------------Local but not gov - 5-------------------------------------
GSTIN I-Number     I-Date I-Value Tax-Rate Taxable-Value
    A       S3 2022-04-03  118.00   18.000            99
    A       S4 2022-04-04  118.00   18.000           100
    A       S7 2022-04-07  118.00   18.000           100
    A       S7 2022-04-07  118.00   18.000           100
    A       s9 2022-04-09  118.00   18.000           100
----------------------------------------------------------------------------

----------------------Gov but not local - 4-------------------------------------
GSTIN I-Number              I-Date I-Value Tax-Rate Taxable-Value
    A       S3          2022-04-03  118.00   18.000           100
    A       S4          2022-04-04  118.01   18.000           100
            S8 2022-04-08 09:30:00  118.00   18.000           100
    A       S9          2022-04-09  118.00   18.000           100
----------------------------------------------------------------------------
"""
