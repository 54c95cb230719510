"""Entry point for `python -m ingot` and spark-submit."""

from ingot.cli import main

if __name__ == "__main__":
    main()
