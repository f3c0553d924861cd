"""Link marketplace listings to a product catalog on Spark."""

from shelfmatch.jobs.match import BadInputError, MatchReport, run_match_job
from shelfmatch.operators.catalog import Catalog
from shelfmatch.operators.matching import Matcher, match_listings
from shelfmatch.rules import MatchRules

__all__ = [
    "BadInputError",
    "Catalog",
    "MatchReport",
    "MatchRules",
    "Matcher",
    "match_listings",
    "run_match_job",
]
