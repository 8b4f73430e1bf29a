"""Entry point for running the corpus commands with `python -m lanewise.llm` or spark-submit."""

from lanewise.llm.cli import main

if __name__ == "__main__":
    main()
