from latelane.cli import run_queries
from latelane.llm import queries
from latelane.queries.catalog import get_entry_points

run_queries("latelane.llm", get_entry_points([queries]))
