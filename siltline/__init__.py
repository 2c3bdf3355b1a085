"""Turn database change feeds into keyed, partitioned, queryable tables with PySpark."""

from siltline.session import build_session
from siltline.tables.spec import DeletePolicy, KeyScope, MergePolicy, TableSpec
from siltline.tables.table import Table

__all__ = [
    "DeletePolicy",
    "KeyScope",
    "MergePolicy",
    "Table",
    "TableSpec",
    "build_session",
]
