"""Entry point for `python -m carewalk` and for spark-submit."""

from carewalk.cli import main

if __name__ == "__main__":
    main()
