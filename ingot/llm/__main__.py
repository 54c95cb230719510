"""Entry point for `python -m ingot.llm` and spark-submit."""

from ingot.llm.cli import main

if __name__ == "__main__":
    main()
