"""Loads reference SQL kept as ``.sql`` files beside the code they check.

Each file states, in DuckDB SQL over tables named like the inputs, what the
query of the same name returns; the test suite compares the two.
"""

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
