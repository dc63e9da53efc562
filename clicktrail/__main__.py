"""``python -m clicktrail <job> ...`` runs the command-line entry."""

import sys

from clicktrail.cli import main

sys.exit(main())
