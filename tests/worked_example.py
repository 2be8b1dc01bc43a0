"""A synthetic ledger small enough to verify by hand, with the corresponding market ticks."""

from datetime import datetime

from tests.builders import make_tick

LEDGER_CSV = """\
txid,refid,time,type,subtype,aclass,asset,amount,fee,balance
,D1,2021-01-01 09:59:00,deposit,,currency,ZEUR,1000,0,
L01,D1,2021-01-01 10:00:30,deposit,,currency,ZEUR,1000,0,
L02,T1,2021-01-02 10:00:30,trade,,currency,ZEUR,-200,2,
L03,T1,2021-01-02 10:00:30,trade,,currency,XETH,2,0,
L04,T2,2021-01-03 10:00:30,trade,,currency,ZEUR,-450,3,
L05,T2,2021-01-03 10:00:30,trade,,currency,XETH,3,0,
L06,T3,2021-01-04 10:00:30,trade,,currency,XETH,-4,0,
L07,T3,2021-01-04 10:00:30,trade,,currency,ZEUR,800,4,
L08,T4,2021-01-05 10:00:30,trade,,currency,XETH,-2,0.01,
L09,T4,2021-01-05 10:00:30,trade,,currency,ADA,500,0,
L10,W1,2021-01-06 10:00:30,withdrawal,,currency,ZEUR,-100,1,
L11,S1,2021-01-07 10:00:30,staking,,currency,ADA.S,5,0,
L12,S2,2021-01-08 10:00:30,staking,,currency,ADA.S,4,0,
"""

# T1 is priced from the second tick; the first and third fall just before and after it.
TICKS = [
    make_tick("etheur", datetime(2021, 1, 2, 9, 59, 59), 99, 1),
    make_tick("etheur", datetime(2021, 1, 2, 10, 0, 5), 100, 2),
    make_tick("etheur", datetime(2021, 1, 2, 10, 0, 31), 101, 3),
    make_tick("etheur", datetime(2021, 1, 3, 10, 0, 0), 150, 4),
    make_tick("etheur", datetime(2021, 1, 4, 10, 7, 0), 200, 5),
    make_tick("etheur", datetime(2021, 1, 5, 10, 0, 10), 250, 6),
    make_tick("adaeur", datetime(2021, 1, 5, 10, 0, 10), 1, 7),
    make_tick("adaeur", datetime(2021, 1, 7, 10, 0, 10), 1.2, 8),
    make_tick("adaeur", datetime(2021, 1, 8, 10, 0, 10), 1.5, 9),
]

ASSET_PAIRS = [
    {"asset": "ZEUR"},
    {"asset": "XETH", "pair": "etheur"},
    {"asset": "ADA", "pair": "adaeur"},
    {"asset": "ADA.S", "pair": "adaeur"},
]
