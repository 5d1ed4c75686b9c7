"""PII pseudonymization with keyed, format-preserving surrogates, implemented in pure Spark SQL.

Names, street, e-mail, IP and MAC addresses, phone, card, account and social security numbers and
secrets are each replaced with a surrogate of the same kind. Surrogates preserve the script, the
gender of a name, and the length, separators, casing and check digits of an identifier. The mapping
is one-to-one across the corpus, regardless of how an entity is formatted, and no surrogate collides
with a real entity in the corpus. A full name detected in one text is also replaced in all others.
"""

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    min_by,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from airweft.errors import AirweftError
from airweft.llm import entities, surrogate_forms
from airweft.llm.tables import Materializer, scratch_tables
from airweft.session import materialize

ENTITY_KEYS = ["kind", "identity"]
ATTEMPTS_PER_PASS = 4
PASSES_PER_FORMAT = 2
MAX_PASSES = 16


def pseudonymize_pii(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add (or overwrite) an ``n_replaced`` column.

    Surrogates are deterministic for a given secret ``key`` and corpus. A hash of the key appears in
    query plans, so treat those as secrets too. All other columns pass through, and every row is
    processed, even with a null or duplicate ``doc_id``. Texts without PII, including null and empty
    ones, are unchanged. Long texts are scanned in full. Empty input returns an empty result.
    """
    text = F.col("row.text")
    rows = docs.drop("n_replaced").select(struct("*").alias("row"))
    row_key = unhex(sha2(concat_ws(":", xxhash64("row.doc_id"), text), 256))
    with scratch_tables(docs.sparkSession) as checkpoint:
        texts = _with_person_names(
            rows.select(text, row_key.alias("row_key")), checkpoint
        )
        with_names = texts.withColumn(
            "names", entities.extract_name_words(F.col("persons"))
        )
        pattern = entities.build_mention_pattern(F.col("text"), F.col("names"))
        mentions = regexp_extract_all("text", pattern, 0).alias("mentions")
        matches = checkpoint(with_names.select("row_key", "names", mentions)).filter(
            "size(mentions) > 0"
        )
        replacements = materialize(_build_replacements(matches, key, checkpoint))

    rows = rows.select("row", row_key.alias("row_key"))
    rows = rows.join(replacements.hint("shuffle_hash"), "row_key", "left")
    segments = split(text, entities.build_mention_pattern(text, F.col("names")))
    parts = zip_with(
        segments,
        "replacements",
        lambda segment, surrogate: concat_ws("", segment, surrogate),
    )
    rewritten = when(F.col("replacements").isNull(), text).otherwise(
        array_join(parts, "")
    )
    n_replaced = (
        coalesce(array_size("replacements"), lit(0)).cast("long").alias("n_replaced")
    )
    rows = rows.select(
        F.col("row").withField("text", rewritten).alias("row"), n_replaced
    )
    return rows.select("row.*", "n_replaced")


def assign_surrogates(
    distinct_entities: DataFrame, key: str, checkpoint: Materializer
) -> DataFrame:
    """Return ``kind, identity, surrogate`` for materialized, distinct ``kind, identity, role`` rows.

    Each pass generates a few candidates per unassigned entity. Candidates that collide with a real
    entity or an assigned surrogate are rejected, and a candidate shared by several entities goes to
    only one of them. An entity gets a longer surrogate only after repeated collisions, which mean
    that its format's value space is exhausted.
    """
    assigned, pending = [], distinct_entities
    for pass_index in range(MAX_PASSES):
        reserved = reduce(
            DataFrame.union,
            (df.select("kind", "surrogate") for df in assigned),
            distinct_entities.selectExpr("kind", "identity AS surrogate"),
        )
        available = checkpoint(_generate_candidates(pending, key, pass_index)).join(
            reserved, ["kind", "surrogate"], "anti"
        )
        winner = F.min(struct("attempt", "identity")).alias("winner")
        deduplicated = available.groupBy("kind", "surrogate").agg(winner)
        by_entity = deduplicated.select("kind", "surrogate", "winner.*").groupBy(
            *ENTITY_KEYS
        )
        assigned.append(
            checkpoint(by_entity.agg(min_by("surrogate", "attempt").alias("surrogate")))
        )
        pending = checkpoint(pending.join(assigned[-1], ENTITY_KEYS, "anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
    raise AirweftError(
        "The corpus holds too many of all IPv4 addresses to find unused ones."
    )


def _with_person_names(texts: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Add ``persons``: names detected in the text, plus word pairs detected as names in any text."""
    detected = entities.extract_person_names(F.col("text"))
    pairs = entities.extract_name_pairs(F.col("text"))
    extracted = checkpoint(
        texts.select("row_key", detected.alias("own"), pairs.alias("pairs"))
    )
    names = extracted.select(
        explode(transform("own", entities.bare_name)).alias("name")
    ).distinct()
    known_pairs = checkpoint(
        names.select(
            explode(entities.extract_name_pairs(F.col("name"))).alias("person")
        )
    )
    candidate_pairs = extracted.select("row_key", explode("pairs").alias("person"))
    matches = extracted.select("row_key", explode("own").alias("person")).unionByName(
        candidate_pairs.join(known_pairs, "person", "left_semi")
    )
    persons = matches.groupBy("row_key").agg(
        sort_array(collect_set("person")).alias("persons")
    )
    joined = texts.join(checkpoint(persons), "row_key", "left")
    return joined.withColumn("persons", coalesce("persons", array()))


def _generate_candidates(pending: DataFrame, key: str, pass_index: int) -> DataFrame:
    attempts = range(
        pass_index * ATTEMPTS_PER_PASS, (pass_index + 1) * ATTEMPTS_PER_PASS
    )
    inputs = {
        "seed": _hmac_sha256(key, concat_ws(" ", *ENTITY_KEYS, "attempt")),
        "extra": lit(pass_index // PASSES_PER_FORMAT),
        "is_hex": F.col("identity").rlike("^[0-9A-Fa-f:]+$"),
    }
    # Emit the inputs from a generator (inline) so Spark evaluates them once, not per character.
    return (
        pending.withColumn("attempt", explode(lit(list(attempts))))
        .select(
            "*",
            inline(array(struct(*(col.alias(name) for name, col in inputs.items())))),
        )
        .withColumn("drawn", expr(surrogate_forms.generate_surrogate_candidate()))
        .withColumn("surrogate", expr(surrogate_forms.with_check_digits("drawn")))
        .select(*ENTITY_KEYS, "attempt", "surrogate")
    )


def _hmac_sha256(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA-256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in padded_key)), digest), 256)
        )
    return digest


def _build_replacements(
    matches: DataFrame, key: str, checkpoint: Materializer
) -> DataFrame:
    """Return ``names`` and ``replacements``, in mention order, for each text with mentions."""
    matches = matches.dropDuplicates(["row_key"])
    mentions = matches.selectExpr("row_key", "posexplode(mentions) AS (place, mention)")
    mentions = checkpoint(entities.with_entities(mentions))

    # `role` is the gender for names (if any mention indicates one) and the country code length
    # for phone numbers.
    name_words = matches.selectExpr("inline(names)").withColumnRenamed(
        "word", "mention"
    )
    names = entities.with_entities(name_words)
    country_code_length = r"length(regexp_extract(body, r'^\+(\d{1,3}(?=\D)|\d\d)', 1))"
    non_names = mentions.filter("kind != 'name'").selectExpr(
        *ENTITY_KEYS, f"string({country_code_length}) AS role"
    )
    roles = names.select(*ENTITY_KEYS, "role", "is_sure").unionByName(
        non_names, allowMissingColumns=True
    )
    distinct_entities = checkpoint(
        roles.groupBy(*ENTITY_KEYS).agg(expr("max(struct(is_sure, role)).role AS role"))
    )

    # Both sides are materialized, so AQE can split partitions skewed by a very frequent entity.
    formatted = mentions.join(
        assign_surrogates(distinct_entities, key, checkpoint), ENTITY_KEYS
    ).selectExpr(
        "row_key",
        f"struct(place, {surrogate_forms.format_like_mention()} AS new) AS edit",
    )
    sorted_replacements = sort_array(collect_list("edit"))["new"].alias("replacements")
    replacements = formatted.groupBy("row_key").agg(sorted_replacements)
    return replacements.join(matches.select("row_key", "names"), "row_key")
