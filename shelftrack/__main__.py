"""CLI entry point. Run ``python -m shelftrack`` or pass this file to spark-submit."""

from shelftrack.cli import main

if __name__ == "__main__":
    main()
