"""Jobs bound to a data folder: each takes ``(spark, path)`` and returns a DataFrame.

``path`` is a folder holding one ``<table>.parquet`` dataset per table. Jobs
with parameters take them as keyword arguments with the public pages' defaults.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what query ``name`` returns, over views named like the tables.

    These statements are slow, row-by-row definitions kept to test the Spark
    jobs against; they are not used to compute anything.
    """
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
