"""Helpers that compare the rows of a job with those of DuckDB."""

TABLES = ("ad_impressions", "user_profile", "ad_feature", "behavior_log", "item_vectors", "item_popularity",
          "item_exclusions", "auc_history", "ctr_predictions")


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(value, digits=6):
    if isinstance(value, float):
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value)
    return value


def bag(rows, digits=6):
    key = lambda r: tuple((v is None, str(v)) for v in r)
    return sorted((normalize(tuple(r), digits) for r in rows), key=key)
