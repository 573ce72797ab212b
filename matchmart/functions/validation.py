"""Response validation.

Rules, applied in order (the first that matches names the rejection):

1. ``http_error``        status missing or 400 and above
2. ``bad_status``        any other status than 200
3. ``bad_content_type``  the content type is not exactly ``application/json``
                         (so ``application/json; charset=utf-8`` is rejected,
                         as is a missing header)

A response passing all three is accepted (reason null).  The body is not
inspected here; see ``is_complete_json`` for that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchmart.functions.headers import header_lookup

ACCEPTED_CONTENT_TYPE = "application/json"


def reject_reason(response_code: Column, headers: Column) -> Column:
    content_type = header_lookup(headers, "content-type")
    return (
        F.when(response_code.isNull() | (response_code >= 400), F.lit("http_error"))
        .when(response_code != 200, F.lit("bad_status"))
        .when(~content_type.eqNullSafe(F.lit(ACCEPTED_CONTENT_TYPE)), F.lit("bad_content_type"))
    )
