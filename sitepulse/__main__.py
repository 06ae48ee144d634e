"""``python -m sitepulse STAGE SOURCE_DIR ROOT``."""

import sys

from sitepulse.commands import main

if __name__ == "__main__":
    sys.exit(main())
