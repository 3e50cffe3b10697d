"""CLI entry point for ``python -m larder`` and ``spark-submit larder/__main__.py``."""

from larder.cli import main

if __name__ == "__main__":
    main()
