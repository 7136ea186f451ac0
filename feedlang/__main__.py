"""``python -m feedlang``: see ``feedlang.cli``."""

import sys

from feedlang.cli import main

sys.exit(main())
