"""Resolve a crawl's "not modified" revisit records to full responses.

A revisit record has no payload. It refers to the latest earlier full response for the same page, provided their
validators match. That response's headers are updated as an HTTP cache would (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    to_date,
    trim,
    when,
    xxhash64,
)

from kintrace.llm.corpus import eval_once
from kintrace.llm.key_filter import split_by_key
from kintrace.llm.warc import header_value
from kintrace.operators.joins import skew_join
from kintrace.storage.workspace import materialize

# Headers that a revisit must not overwrite: those describing the stored payload, and hop-by-hop headers.
PROTECTED_HEADERS = (
    *(
        "content-length",
        "content-encoding",
        "content-range",
        "content-type",
        "content-md5",
        "content-digest",
    ),
    *("connection", "keep-alive", "te", "trailer", "transfer-encoding", "upgrade"),
    *(
        "proxy-connection",
        "proxy-authenticate",
        "proxy-authentication-info",
        "proxy-authorization",
    ),
)
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"

_REVISITS_PER_TASK = 500
_URL_PATTERN = r"^(?:(?i:https?)://)?([^/?#]*)([^?#]*)\??([^#]*)"


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL the way web archives do for indexing. Return null for a blank URL.

    Strips the `http` or `https` scheme, user info, `www.`, default port, fragment and tracking parameters. The host is
    lowercased, an empty path becomes `/`, and the remaining parameters are sorted.
    """
    authority, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = regexp_replace(lower(authority), r"^(.*@)?(www\.)?|\.?(:80|:443|:)?$", "")
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    base_url = concat(host, coalesce(nullif(path, lit("")), lit("/")))
    return when(trim(url) != "", concat_ws("?", base_url, query))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in `records`, which must have the `parse_records` schema.

    Each row has the revisit's `record_id`, `url`, `canonical_url` and `date`, plus an `outcome`:

    * `resolved`: `headers` and `payload` are the full response as of the revisit.
    * `validator_mismatch`: the earlier response is a different version, so the referenced one is not in the crawl.
    * `validator_missing`: the earlier response has none of the revisit's validators, so its version is unknown.
    * `no_earlier_response`: the page has no untruncated response with status 200 before the revisit.
    * `incomplete_record`: the revisit has no URL or no date.

    `response_id` and `response_date` identify the earlier response. `validator` is the one that was compared: the
    first of `payload_digest`, `etag`, `last_modified` and `refers_to` present in both records. A revisit with no
    validators resolves to the earlier response.

    Timestamp ties between responses go to the greatest `record_id`. Duplicate revisits each get an output row. Only
    payloads referenced by a revisit are shuffled, and pages with very many captures are spread across tasks.
    """
    is_full_response = (
        (col("type") == "response")
        & (col("status") == 200)
        & ~col("truncated").eqNullSafe(True)
    )
    is_not_modified = col("profile").contains("server-not-modified") | (
        col("status") == 304
    )
    captures = materialize(
        _select_captures(
            records.where(
                is_full_response | (col("type") == "revisit") & is_not_modified
            )
        )
    )
    responses = captures.where("is_response")
    revisits = captures.where("not is_response")

    version = F.max(struct("date", "record_id", "validators", "content")).alias(
        "version"
    )
    versions = responses.groupBy("page", "date").agg(version)
    joined = skew_join(
        revisits,
        _asof_join_versions(revisits, versions.dropna()),
        ["page", "date"],
        "left",
    )
    classified = materialize(_classify_revisits(joined))

    bodies = records.where(is_full_response).select(
        _content_key(), col("headers").alias("stored"), "payload"
    )
    resolved = classified.where(col("outcome") == "resolved")
    restored = _join_bodies(resolved, bodies).withColumn(
        "headers", _merged(col("stored"), col("headers"))
    )
    unresolved = classified.where(col("outcome") != "resolved").drop("headers")
    columns = [
        "record_id",
        "url",
        col("page").alias("canonical_url"),
        "date",
        "outcome",
        "validator",
    ]
    columns += ["response_id", "response_date", "headers", "payload"]
    return restored.unionByName(unresolved, allowMissingColumns=True).select(columns)


def _content_key() -> Column:
    """Build a join key for a response's headers and payload that tolerates null or duplicate record ids."""
    return concat_ws(
        " ", "record_id", xxhash64("date", "url", "headers", "payload")
    ).alias("content")


def _select_captures(records: DataFrame) -> DataFrame:
    is_response = col("type") == "response"
    headers = col("headers")
    validators = struct(
        lower("payload_digest").alias("payload_digest"),
        regexp_replace(header_value(headers, "etag"), "^W/", "").alias("etag"),
        header_value(headers, "last-modified").alias("last_modified"),
        when(is_response, col("record_id"))
        .otherwise(col("refers_to"))
        .alias("refers_to"),
    )
    return records.select(
        "record_id",
        "date",
        canonical_url(col("url")).alias("page"),
        is_response.alias("is_response"),
        validators.alias("validators"),
        when(is_response, _content_key()).alias("content"),
        *[when(~is_response, col(name)).alias(name) for name in ("url", "headers")],
    )


def _asof_join_versions(revisits: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join each revisit's `page` and `date` to the latest version strictly before it, returned as `earlier`.

    Each page's timeline is partitioned by day. One window runs over the timestamps within a day, and another
    forward-fills each day's last version to later days, so no window partition holds all the captures of a page.
    """
    revisit_keys = revisits.select("page", "date").dropna().distinct()
    timeline = revisit_keys.unionByName(versions, allowMissingColumns=True).withColumn(
        "day", to_date("date")
    )
    timeline = materialize(timeline)

    def previous_version(*order_by: Column | str, partition_by: list[str]) -> Column:
        preceding_rows = (
            Window.partitionBy(partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("version").over(preceding_rows)

    daily = timeline.groupBy("page", "day").agg(F.max("version").alias("version"))
    daily = daily.select(
        "page", "day", previous_version("day", partition_by=["page"]).alias("carried")
    )
    # Revisits have a null version and sort first on ties, so they never match a response with the same timestamp.
    intraday = timeline.withColumn(
        "seen",
        previous_version(
            "date", col("version").isNotNull(), partition_by=["page", "day"]
        ),
    )
    revisit_rows = intraday.where(col("version").isNull()).join(daily, ["page", "day"])
    return revisit_rows.select(
        "page", "date", coalesce("seen", "carried").alias("earlier")
    )


def _classify_revisits(joined: DataFrame) -> DataFrame:
    checks, has_validator = [], lit(False)
    for name in joined.schema["validators"].dataType.names:
        revisit_value = col("validators")[name]
        response_value = col("earlier.validators")[name]
        is_comparable = revisit_value.isNotNull() & response_value.isNotNull()
        has_validator = has_validator | revisit_value.isNotNull()
        if name == "payload_digest":
            is_comparable &= substring_index(revisit_value, ":", 1) == substring_index(
                response_value, ":", 1
            )
        checks.append(
            when(
                is_comparable,
                struct(
                    lit(name).alias("validator"),
                    (revisit_value == response_value).alias("agrees"),
                ),
            )
        )
    first_check = coalesce(*checks)
    outcome = (
        when(col("page").isNull() | col("date").isNull(), "incomplete_record")
        .when(col("earlier").isNull(), "no_earlier_response")
        .when(~first_check["agrees"], "validator_mismatch")
        .when(first_check.isNull() & has_validator, "validator_missing")
        .otherwise("resolved")
    )
    return joined.select(
        *["record_id", "url", "page", "date", "headers", "earlier.content"],
        outcome.alias("outcome"),
        first_check["validator"].alias("validator"),
        col("earlier.record_id").alias("response_id"),
        col("earlier.date").alias("response_date"),
    )


def _join_bodies(revisits: DataFrame, bodies: DataFrame) -> DataFrame:
    """Deduplicate response bodies and join them to revisits in one shuffle. Only skewed keys need a second one."""
    bodies = split_by_key(bodies, revisits, "content")[0].dropDuplicates(["content"])
    if (
        revisits.groupBy("content")
        .count()
        .where(col("count") > _REVISITS_PER_TASK)
        .isEmpty()
    ):
        return revisits.join(bodies, "content")
    return skew_join(revisits, bodies, ["content"])


def _merged(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert new headers into the stored ones, replacing all values per name. Skips protected and hop-by-hop ones."""
    stored_headers, new_headers = coalesce(stored_headers, array()), coalesce(
        new_headers, array()
    )
    hop_by_hop_names = split(
        lower(coalesce(header_value(new_headers, "connection"), lit(""))), r"\s*,\s*"
    )

    def filter_updates(excluded_names: Column) -> Column:
        return F.filter(
            new_headers, lambda header: ~array_contains(excluded_names, header["name"])
        )

    def apply_updates(updates: Column) -> Column:
        return concat(
            F.filter(
                stored_headers,
                lambda header: ~array_contains(updates["name"], header["name"]),
            ),
            updates,
        )

    return eval_once(
        eval_once(
            concat(lit(list(PROTECTED_HEADERS)), hop_by_hop_names), filter_updates
        ),
        apply_updates,
    )
