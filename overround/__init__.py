"""overround: football over/under 2.5 goals market analytics on Spark.

Loads landed results-and-odds feeds and expected-goals pages, removes the
bookmaker margin from prices, builds leakage-safe pre-match features,
reports on market margins and calibration, evaluates models with
season-by-season walk-forward validation and accounts for staking
strategies over stored predictions.  Every job is a DataFrame plan.
"""

from overround.session import build_session, checkpoint_root
from overround.sources.tables import Tables

__all__ = ["Tables", "build_session", "checkpoint_root"]
