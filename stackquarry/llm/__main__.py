"""CLI entry point for the training-data queries."""

from stackquarry.cli import main
from stackquarry.llm.queries import QUERIES

if __name__ == "__main__":
    main(jobs=QUERIES)
