"""CLI entry point for ``python -m stackquarry`` and ``spark-submit``."""

from stackquarry.cli import main

if __name__ == "__main__":
    main()
