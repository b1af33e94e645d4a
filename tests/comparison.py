"""Reference SQL in DuckDB, and rows made comparable."""


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in ["rides", "ride_lines", "stations", "rider_lines", "follow_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalise(rows, digits: int = 6):
    def cell(x):
        if isinstance(x, float):
            return round(x, digits)
        if isinstance(x, list):
            return tuple(cell(v) for v in x)
        return x

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)
