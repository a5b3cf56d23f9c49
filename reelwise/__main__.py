"""Entry point for `python -m reelwise` and spark-submit."""

from reelwise.cli import main

if __name__ == "__main__":
    main()
