"""CLI entry point for ``python -m twintext`` and spark-submit."""

from twintext.cli import main

if __name__ == "__main__":
    main()
