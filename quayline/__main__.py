"""Entry point for `python -m quayline` and for spark-submit."""

from quayline.cli import main

if __name__ == "__main__":
    main()
