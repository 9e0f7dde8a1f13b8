"""Definitions of the three city feeds and related constants shared across jobs."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Feed:
    """A polled JSON feed.

    ``source`` tags its rows in the raw layer. Polls are scheduled every ``poll_every``, starting at
    ``poll_offset`` after midnight UTC.
    """

    name: str
    source: str
    poll_every: timedelta
    poll_offset: timedelta = timedelta(0)


# Each feed's source tag and polling schedule.
WEATHER = Feed("weather", "open_meteo", timedelta(minutes=15))
TRANSIT = Feed("transit", "511_transit", timedelta(minutes=15))
INCIDENTS = Feed(
    "incidents", "sf_311", timedelta(days=1), poll_offset=timedelta(hours=2)
)

FEEDS = (WEATHER, TRANSIT, INCIDENTS)
FEED_NAMES = [feed.name for feed in FEEDS]

# Maximum number of service requests per pull. A pull of this size may have been truncated.
RECORD_CAP = 50_000
