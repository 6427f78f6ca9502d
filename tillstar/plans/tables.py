"""Registry of all warehouse tables managed by the jobs."""

from tillstar.model.star import FINISHED_LOADS, STAGING, STAR_TABLES, WITHDRAWALS
from tillstar.plans.loads.history import ITEM_VERSIONS, VERSIONED_SALES
from tillstar.plans.loads.intake import PUBLISHED_FILES, STAGED_FILES, reservations_of
from tillstar.plans.loads.staging import REJECTED_FILES
from tillstar.plans.loads.star import STAGING_QUARANTINE
from tillstar.plans.reports.monthly_upsert import CONTRIBUTIONS, MONTHLY_MART
from tillstar.plans.reports.refresh import MARTS
from tillstar.streaming.aggregates import (
    LIVE_ITEM_SUMMARY,
    LIVE_MONTHLY_SALES,
    LIVE_TOP_ITEM_NAMES,
)
from tillstar.streaming.counters import PROGRESS, TOTALS
from tillstar.streaming.records import CLEAN_RECORDS, UNIQUE_MESSAGES
from tillstar.streaming.sinks import OUTCOMES, QUARANTINE, REDRIVES
from tillstar.streaming.star import MESSAGE_MEMBERS

TABLES = (
    *STAR_TABLES,
    *(mart.table for mart in MARTS),
    *(MONTHLY_MART, CONTRIBUTIONS, ITEM_VERSIONS, VERSIONED_SALES),
    *(STAGING, REJECTED_FILES, STAGING_QUARANTINE, FINISHED_LOADS, WITHDRAWALS),
    *(
        STAGED_FILES,
        PUBLISHED_FILES,
        *map(reservations_of, (STAGED_FILES, PUBLISHED_FILES)),
    ),
    *(QUARANTINE, REDRIVES, OUTCOMES, PROGRESS, TOTALS),
    *(CLEAN_RECORDS, UNIQUE_MESSAGES, MESSAGE_MEMBERS),
    *(LIVE_MONTHLY_SALES, LIVE_TOP_ITEM_NAMES, LIVE_ITEM_SUMMARY),
)
