from collections import Counter


def rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())
