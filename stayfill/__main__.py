"""CLI entry point for ``python -m stayfill`` and ``spark-submit``."""

from stayfill.cli import main

if __name__ == "__main__":
    main()
