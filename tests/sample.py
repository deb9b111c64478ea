"""Synthetic ledger with intentional data quality issues, small enough to verify by hand."""

from tests.awkward import HEADER

LEDGER_CSV = f"""{HEADER}
1,PAYMENT,1000.0,C99999,20000.0,19000.0,M10001,0.0,0.0,0,0
2, transfer ,5000.0, C99999 ,19000.0,13500.0,C20002,0.0,5000.0,1,1
3,CASH_OUT,2000.0,C99999,13500.0,11500.0,C20003,0.0,2000.0,0,0
4,DEBIT,500.0,C99999,11500.0,11000.0,C20004,0.0,500.0,0,0
4,PAYMENT,1500.0,C99999,11000.0,9500.0,M10001,0.0,0.0,0,0
4,payment,1500.0,C99999,11000.0,9600.0,M10001,0.0,0.0,0,0
5,PAYMENT,0.1,C12345,0.3,0.2,M10001,0.0,0.0,0,0
6,CASH_IN,100.0,C30003,50.0,150.0,C20002,0.0,0.0,0,0
7,,0.0,C40004,,,C20002,,,,
8,TRANSFER,-1.0,C50005,1.0,2.0,C20002,0.0,0.0,0,0
8,TRANSFER,oops,C50005,1.0,0.0,C20002,0.0,0.0,0,0
8,TRANSFER,1.0,,1.0,0.0,C20002,0.0,0.0,0,0
8,TRANSFER,1.0,C50005,1.0,0.0,  ,0.0,0.0,0,0
"""

PROFILES = [
    ("C12345", 1, 0.1, 0.1, 0, 0.0, 0),
    ("C30003", 1, 100.0, 100.0, 0, 200.0, 0),
    ("C40004", 1, 0.0, 0.0, 0, None, None),
    ("C99999", 5, 10000.0, 2000.0, 2, 500.0, 1),
]
