"""Product-review analytics on Spark: cleaning, rankings, correlations, segments and text mining."""

from starsift.session import build_session
from starsift.sources.database import Database

__all__ = ["Database", "build_session"]
__version__ = "0.1.0"
