"""Campaign-name cleaning."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig

# A trailing launch date such as " | 27 March 2026", then a trailing " | March 2026".
DAY_MONTH_YEAR_SUFFIX = r" \| [0-9]{1,2} [A-Za-z]{3,9} [0-9]{4}\z"
MONTH_YEAR_SUFFIX = r" \| [A-Za-z]{3,9} [0-9]{4}\z"


def clean_campaign(name: Column | str, cfg: JourneyConfig = DEFAULT) -> Column:
    """Strip the account prefix, then a trailing day-month-year, then a trailing month-year.

    Each step applies once and spacing must match exactly, so ``Kestrel|Search - X|3 Mar 2026``
    is unchanged. ``Kestrel | Search - Brand | 27 March 2026`` gives ``Search - Brand``.
    """
    n = F.col(name) if isinstance(name, str) else name
    prefix = "^" + re.escape(cfg.campaign_prefix)
    step1 = F.regexp_replace(n, prefix, "")
    step2 = F.regexp_replace(step1, DAY_MONTH_YEAR_SUFFIX, "")
    return F.regexp_replace(step2, MONTH_YEAR_SUFFIX, "")
