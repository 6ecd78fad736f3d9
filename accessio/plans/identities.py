"""Entity resolution for collector names.

Each spelling is first normalized to a form that ignores case, accents and punctuation. Then:

1. Forms with the same words in any order match.
2. Forms one typo apart, of any length, match if they share a collection site or week. Two active
   collectors with nearly identical names but no shared site or week remain separate.
3. A rare form left unmatched by rule 2 is treated as a misspelling of the most frequent form one
   typo away, provided it is long enough to make a coincidental match unlikely.
4. "J. Smith" is assigned to the candidate ("John Smith" or "Jane Smith") with which it exclusively
   shares the most sites and weeks, or to the only candidate. This never merges two full names.

Every rule is an equi-join on a key that implies a match, which avoids pairwise name comparisons.
Sites and weeks are looked up only for ambiguous forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    length,
    lit,
    posexplode,
    struct,
    unix_date,
    when,
)

from accessio.functions.logic import first_matching_label
from accessio.functions.names import (
    initialled,
    starts_with_initial,
    person_form,
    sort_words,
)
from accessio.operators.components import build_star_edges, with_component
from accessio.operators.frames import distinct_keys, aggregate_by_key, stack
from accessio.operators.integrity import find_duplicate_key_rows
from accessio.operators.keys import filter_new_keys
from accessio.operators.typos import TYPO_KEY, with_typo_keys
from accessio.runtime.scratch import materialize

# Shorter names one letter apart can be different people, so they need a shared site or week.
MIN_UNAMBIGUOUS_LENGTH = 8
# Forms with at most this many visits are too rare to be expected to share a site or week.
RARE_VISITS = 3

CONTEXT_COLUMNS = ["context_kind", "context"]


def link_identities(mentions: DataFrame) -> DataFrame:
    """Cluster the names in ``mentions`` (``name``, ``gathering_date``, ``site_id``) by person.

    Date and site may be null. Returns one row per ``name`` with its number of distinct ``visits``,
    the canonical (most frequent full) spelling as ``person``, that person's number of ``spellings``,
    and its ``relation`` to the canonical spelling: 'preferred', 'same_words', 'initial' or 'typo'.
    """
    mentions = materialize(mentions.filter(isnotnull("name")).distinct())
    visit_count = count_if(isnotnull("gathering_date") | isnotnull("site_id")).alias(
        "visits"
    )
    names = (
        mentions.groupBy("name")
        .agg(visit_count)
        .withColumn("form", person_form("name"))
    )
    # A name without letters or digits has no identifying content, so it matches only itself.
    form_or_name = when(col("form") == "", col("name")).otherwise(col("form"))
    names = materialize(names.withColumn("form", form_or_name))

    variants = _group_name_variants(names, mentions)
    members = materialize(
        variants.filter("written")
        .join(_resolve_initials(variants, mentions), "group", "left")
        .select("name", "form", "visits", coalesce("owner", "group").alias("group"))
    )

    sort_key = struct(starts_with_initial("form"), -col("visits"), "name", "form")
    persons = aggregate_by_key(
        members,
        ["group"],
        F.min(sort_key).alias("person"),
        count("*").alias("spellings"),
    )
    relation = first_matching_label(
        preferred=col("name") == col("person.name"),
        same_words=sort_words("form") == sort_words("person.form"),
        initial=starts_with_initial("form") & ~starts_with_initial("person.form"),
        typo=lit(True),
    )
    return members.join(persons, "group").select(
        "name",
        "visits",
        col("person.name").alias("person"),
        "spellings",
        relation.alias("relation"),
    )


def _get_label_contexts(
    name_labels: DataFrame, mentions: DataFrame, label_col: str
) -> DataFrame:
    """Return the distinct sites and weeks per label, mapping names to labels via ``name_labels``."""
    week = floor(unix_date("gathering_date") / 7)
    contexts = stack(
        dict(zip(CONTEXT_COLUMNS, pair))
        for pair in (("site", col("site_id")), ("week", week))
    )
    labelled = mentions.join(materialize(name_labels.select("name", label_col)), "name")
    return labelled.select(label_col, contexts).filter(isnotnull("context")).distinct()


def _group_name_variants(names: DataFrame, mentions: DataFrame) -> DataFrame:
    """Assign a ``group`` to each name's ``form`` using rules 1 to 3.

    Each full name also gets a derived row (``written`` is false) for its initialled variant, so
    "J. Smiht" can match "J. Smith" even if that spelling is not in the input. Full and initialled
    forms never share a group.
    """
    exploded_forms = posexplode(array_distinct(array("form", initialled("form"))))
    variants = names.select("name", "visits", exploded_forms.alias("reading", "form"))
    forms = materialize(
        variants.filter(col("form").rlike(r"[\p{L}\p{N}]"))
        .groupBy("form")
        .agg(F.sum("visits").alias("visits"))
        .withColumns(
            {"short": starts_with_initial("form"), "words": sort_words("form")}
        )
    )
    word_order_edges = build_star_edges(forms, ["words", "short"], "form")
    edges = word_order_edges.unionByName(
        _build_typo_edges(forms.drop("words"), variants, mentions)
    )
    grouped = with_component(variants, "form", edges, "group")
    return materialize(
        grouped.withColumn("written", col("reading") == 0).drop("reading")
    )


def _build_typo_edges(
    forms: DataFrame, variants: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Build the match edges for rules 2 and 3. A different initial is never treated as a typo."""
    blocking_key = [*TYPO_KEY, "short"]
    keyed = with_typo_keys(forms, "form", swaps=True).filter(
        "NOT short OR abs(typo_at) > 2"
    )
    candidates = materialize(find_duplicate_key_rows(keyed, blocking_key))

    ambiguous = variants.join(distinct_keys(candidates, ["form"]), "form", "left_semi")
    candidate_contexts = candidates.join(
        _get_label_contexts(ambiguous, mentions, "form"), "form"
    )
    context_edges = materialize(
        build_star_edges(
            candidate_contexts, [*blocking_key, *CONTEXT_COLUMNS], "form"
        ).distinct()
    )

    matched_forms = context_edges.select(explode(array("a", "b")).alias("form"))
    most_frequent = aggregate_by_key(
        candidates, blocking_key, F.max(struct("visits", "form")).alias("most_used")
    )
    is_likely_typo = (col("visits") <= RARE_VISITS) & (
        length("form") >= MIN_UNAMBIGUOUS_LENGTH
    )
    rare_form_edges = (
        filter_new_keys(
            candidates.filter(is_likely_typo), matched_forms.distinct(), ["form"]
        )
        .join(most_frequent, blocking_key)
        .groupBy(col("form").alias("a"))
        .agg(F.max("most_used")["form"].alias("b"))
    )
    return context_edges.unionByName(rare_form_edges)


def _resolve_initials(variants: DataFrame, mentions: DataFrame) -> DataFrame:
    """Map each resolvable ``group`` of initialled forms to its full-name group, ``owner`` (rule 4)."""
    observed = variants.filter("written")
    candidates = materialize(
        variants.filter("NOT written")
        .join(distinct_keys(observed, ["group"]), "group", "left_semi")
        .join(observed.select("name", col("group").alias("owner")), "name")
        .select("group", "owner")
        .distinct()
    )

    def select_unambiguous(rows: DataFrame, key: list[str]) -> DataFrame:
        counts = rows.groupBy(*key).agg(
            F.min("owner").alias("owner"), count("*").alias("many")
        )
        return counts.filter("many = 1").drop("many")

    ambiguous = find_duplicate_key_rows(candidates, ["group"])
    ambiguous_groups = ambiguous.select(explode(array("group", "owner")).alias("group"))
    ambiguous_names = observed.join(
        distinct_keys(ambiguous_groups, ["group"]), "group", "left_semi"
    )
    contexts = materialize(_get_label_contexts(ambiguous_names, mentions, "group"))
    owner_contexts = ambiguous.join(
        contexts.withColumnRenamed("group", "owner"), "owner"
    )
    overlaps = (
        select_unambiguous(owner_contexts, contexts.columns)
        .join(contexts, contexts.columns)
        .select("group", "owner")
    )
    scores = materialize(overlaps.groupBy("group", "owner").count())
    max_scores = aggregate_by_key(scores, ["group"], F.max("count").alias("count"))
    best_matches = select_unambiguous(
        scores.join(max_scores, ["group", "count"]), ["group"]
    )
    return best_matches.unionByName(select_unambiguous(candidates, ["group"]))
