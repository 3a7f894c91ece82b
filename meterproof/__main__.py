import sys

from meterproof.cli import main

sys.exit(main())
