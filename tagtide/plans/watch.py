"""The watch configuration: which tags are followed, the stored history window
and the run days the jobs default to.  Jobs take every value as an argument;
these are the defaults of the deployed schedule."""

from __future__ import annotations

import datetime as dt

# First and last day of the stored snapshot history.
HISTORY_START = dt.date(2026, 11, 16)
HISTORY_END = dt.date(2026, 12, 13)
# The day whose landed pages are ingested next.
RUN_DAY = dt.date(2026, 12, 14)

# Tags whose answers are collected by the excerpt search.
ANSWER_TAGS = ["sheet-addins", "writer-addins", "mail-addin", "deck-addins",
               "mail-web-addins", "lumen-js", "writer-web-addins"]
# Tags whose answerers' expertise is profiled.
EXPERTISE_TAGS = ["mail-addin", "mail-web-addins", "sheet-addins", "writer-addins"]
# Tag whose community share is reported daily.
COMMUNITY_TAG = "lumen-js"
# Tag and day offset of the topic clustering corpus.
CLUSTER_TAG = "mail-addin"
CLUSTER_DAYS_BACK = 2
# Tags and columns of the default snapshot slice.
SLICE_TAGS = ["mail-addin", "mail-web-addins"]
SLICE_COLUMNS = ["question_id", "queried_tag", "title"]
