"""Entry point for ``python -m tapemill`` and for ``spark-submit``."""

from tapemill.cli import main

if __name__ == "__main__":
    main()
