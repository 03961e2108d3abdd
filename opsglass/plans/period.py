"""The reporting period that the named queries use. The jobs themselves take times as arguments."""

from datetime import datetime, timedelta, timezone

AS_OF = datetime(2026, 3, 9, tzinfo=timezone.utc)

# The last two days are held out from training and used for model evaluation.
HOLDOUT_START = AS_OF - timedelta(days=2)
