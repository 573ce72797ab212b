"""Column expressions used across the jobs.  All run inside the JVM."""

from matchmart.functions.headers import header_lookup
from matchmart.functions.json import (
    canonical_json,
    is_complete_json,
    json_whole_number,
    parse_fraction,
    variant_fraction,
)
from matchmart.functions.paths import raw_path, raw_path_date, staging_path
from matchmart.functions.time import (
    capture_date,
    iso_utc_text,
    ntz_as_utc_instant,
    utc_date,
    utc_wall_clock,
)
from matchmart.functions.validation import reject_reason

__all__ = [
    "canonical_json",
    "capture_date",
    "header_lookup",
    "is_complete_json",
    "iso_utc_text",
    "json_whole_number",
    "ntz_as_utc_instant",
    "parse_fraction",
    "raw_path",
    "raw_path_date",
    "reject_reason",
    "staging_path",
    "utc_date",
    "utc_wall_clock",
    "variant_fraction",
]
