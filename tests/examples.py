"""Small inputs built by the tests, with expected values worked out by hand."""

import datetime as dt

# Closing prices on consecutive days from 2015-01-01.
CLOSES = {
    "AAA": [10, 12, 12, 14, 18, 20, 26],
    "BBB": [30, 28, 29, 24, 22, 22, 13],
    "CCC": [5, 5, 5, 5],
    "DDD": [1, 2, 3, 8],
}
START = dt.date(2015, 1, 1)


def example_bars(spark):
    rows = []
    for sym, values in CLOSES.items():
        for i, x in enumerate(values):
            rows.append((sym, START + dt.timedelta(days=i), float(x), int(x) * 100))
    return spark.createDataFrame(rows, "sym string, trade_date date, close double, volume bigint")


def by_sym(df, *cols):
    return {r["sym"]: tuple(r[c] for c in cols) for r in df.collect()}
