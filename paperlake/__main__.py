import sys

from paperlake.cli import main

sys.exit(main())
