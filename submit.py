"""Entry point for spark-submit; takes the same arguments as ``python -m claimcast``."""

from claimcast.cli import main

if __name__ == "__main__":
    main()
