"""Shared fragments of the DuckDB reference SQL that defines each query's expected result.

The SQL follows the definitions literally, comparing every pair without pruning. It shares no
code with the Spark operators, so it serves as an independent test oracle.
"""

from __future__ import annotations

# Unicode White_Space characters, split into breaking whitespace and the three non-breaking spaces.
_BREAKING_WHITESPACE = r"\t-\r \x{85}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}"
_NON_BREAKING_SPACES = r"\x{A0}\x{2007}\x{202F}"
_CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"
_NUMBER_PATTERN = r"^ *([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))? *$"
_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_TIMESTAMP_PATTERN = rf"\d{{4}}-\d\d-\d\dT{_HOUR_PATTERN}:[0-5]\d:[0-5]\d\.\d{{3}}(Z|[+-]{_HOUR_PATTERN}:?[0-5]\d)"

TIE_BREAK_ORDER = "product_name, model, family NULLS FIRST, maker, product_id"
LISTINGS = "(SELECT DISTINCT * FROM listings)"


def lowercase(text: str) -> str:
    """Apply full Unicode lowercasing. The built-in does not handle dotted I or final sigma."""
    sigma = rf"regexp_replace({text}, '([{_CASED_LETTERS}])Σ([^{_CASED_LETTERS}]|$)', '\1ς\2', 'g')"
    return f"lower(replace({sigma}, 'İ', 'i' || chr(775)))"


def normalize(text: str) -> str:
    strip_pattern = rf"[^\p{{L}}\p{{Nd}}{_BREAKING_WHITESPACE}{_NON_BREAKING_SPACES}]|[\x{{10000}}-\x{{10FFFF}}]"
    return lowercase(f"regexp_replace({text}, '{strip_pattern}', '', 'g')")


def tokens(text: str) -> str:
    raw_tokens = f"string_split_regex({normalize(text)}, '[{_BREAKING_WHITESPACE}]')"
    trim = f"regexp_replace(piece, '^[{_NON_BREAKING_SPACES}]+|[{_NON_BREAKING_SPACES}]+$', '', 'g')"
    return f"list_filter(list_transform({raw_tokens}, lambda piece: {trim}), lambda piece: piece <> '')"


def maker_key(text: str) -> str:
    return f"coalesce(array_to_string({tokens(text)}, ' '), '')"


def code(text: str) -> str:
    return f"coalesce(array_to_string({tokens(text)}, ''), '')"


def parse_utc_timestamp(text: str) -> str:
    """Parse an announcement date as a UTC timestamp, or null if it is invalid."""
    minutes = f"({text}[25:26]::INT * 60 + {text}[-2:]::INT)"
    offset = (
        f"CASE {text}[24] WHEN 'Z' THEN 0 WHEN '+' THEN {minutes} ELSE -{minutes} END"
    )
    return f"""CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}')
        THEN try_cast({text}[:23] AS TIMESTAMP) - to_minutes({offset}) END"""


def _split_characters(text: str) -> str:
    return f"regexp_extract_all({text}, '(?s).')"


def edits(left: str, right: str) -> str:
    """Compute edit distance by code point, remapping to ASCII since the built-in counts bytes."""
    shared_chars = f"list_sort(list_intersect({_split_characters(left)}, {_split_characters(right)}))"
    remapped = [
        f"array_to_string([chr(coalesce(list_position(alphabet, c) + 2, {fallback_code})) "
        f"FOR c IN {_split_characters(text)}], '')"
        for fallback_code, text in ((1, left), (2, right))
    ]
    return f"""CASE
        WHEN {left} IS NULL OR {right} IS NULL THEN NULL
        WHEN {left} = '' OR {right} = '' THEN length({left} || {right})
        WHEN strlen({left} || {right}) = length({left} || {right}) THEN levenshtein({left}, {right})
        WHEN len({shared_chars}) > 125 THEN error('too many different characters')
        ELSE [levenshtein({remapped[0]}, {remapped[1]}) FOR alphabet IN [{shared_chars}]][1] END"""


def utf16_length(text: str) -> str:
    return rf"length(regexp_replace({text}, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g'))"


def relative_distance(left: str, right: str) -> str:
    max_length = f"greatest({utf16_length(left)}, {utf16_length(right)})"
    return f"({edits(left, right)} / nullif({max_length}, 0))"


def common_length(left: str, right: str) -> str:
    """Compute the longest common subsequence (LCS) length by row-wise dynamic programming."""
    cell = "if(theirs[j[1]] = mine[1], above[j[1]] + 1, greatest(above[j[1] + 1], cells[-1]))"
    next_row = f"""list_reduce([[j] FOR j IN generate_series(1, len(theirs))],
        lambda cells, j: list_append(cells, {cell}), [0::BIGINT])"""
    last_row = f"""list_reduce([[unicode(c)::BIGINT] FOR c IN {_split_characters(left)}],
        lambda above, mine: {next_row}, [0::BIGINT FOR j IN generate_series(0, len(theirs))])"""
    return f"[{last_row}[-1] FOR theirs IN [[unicode(c) FOR c IN {_split_characters(right)}]]][1]"


def documented_rule(threshold_percent: int = 80) -> str:
    """Check whether ``token`` matches ``word``. Prefilters only skip LCS for impossible matches."""
    threshold = f"{threshold_percent} * greatest(length(token), length(word))"
    return f"""CASE
        WHEN 100 * least(length(token), length(word)) <= {threshold} THEN false
        WHEN 100 * (length(token) - length(translate(token, word, ''))) <= {threshold} THEN false
        ELSE 100 * {common_length("token", "word")} > {threshold} END"""


DOCUMENTED_RULE = documented_rule()
AS_WRITTEN_RULE = f"5 * {common_length('token', 'word')} < length(word)"


def with_containment(searches: str, rule: str = DOCUMENTED_RULE) -> str:
    """Replace ``needle`` and ``haystack`` in ``searches`` with the containment score ``share``."""
    return f"""(
    WITH search AS MATERIALIZED (SELECT row_number() OVER () AS search_no, * FROM {searches}),
    cell AS NOT MATERIALIZED (
        SELECT search_no, j - i AS shift, token, word
        FROM (SELECT search_no, len(haystack) - len(needle) AS last_shift,
                     unnest(needle) AS token, generate_subscripts(needle, 1) AS i FROM search)
        JOIN (SELECT search_no, unnest(haystack) AS word, generate_subscripts(haystack, 1) AS j
              FROM search) USING (search_no)
        WHERE j - i BETWEEN 0 AND last_shift),
    tried AS MATERIALIZED (SELECT DISTINCT token, word FROM cell),
    alike AS MATERIALIZED (SELECT token, word, ({rule})::INT AS hit FROM tried),
    laid AS (
        SELECT search_no, sum(hit) AS hits FROM cell JOIN alike USING (token, word)
        GROUP BY search_no, shift),
    top AS (SELECT search_no, max(hits) AS hits FROM laid GROUP BY search_no)
    SELECT search.* EXCLUDE (search_no, needle, haystack),
           if(needle IS NULL OR haystack IS NULL, NULL, coalesce(hits / len(needle), 0)) AS share
    FROM search LEFT JOIN top USING (search_no))"""


def usable_listings(listings: str = LISTINGS) -> str:
    return f"""(
    SELECT listing_id, {normalize("title")} AS title_text, {tokens("title")} AS title_tokens,
           {normalize("manufacturer")} AS seller_text, {maker_key("manufacturer")} AS listing_maker
    FROM {listings} WHERE title IS NOT NULL AND manufacturer IS NOT NULL)"""


def usable_products(products: str = "products") -> str:
    fields = ", ".join(
        f"{normalize(field)} AS {field}_text, {tokens(field)} AS {field}_tokens"
        for field in ("maker", "family", "model")
    )
    return f"""(
    SELECT product_id, product_name, model, family, maker, {fields},
           {lowercase("maker")} AS maker_lower, {maker_key("maker")} AS product_maker
    FROM (SELECT *, manufacturer AS maker FROM {products})
    WHERE product_name IS NOT NULL AND maker IS NOT NULL AND model IS NOT NULL)"""


def block_scores(maker_pairs: str, rule: str = DOCUMENTED_RULE) -> str:
    """Compute ``block_score`` for each distinct ``listing_maker`` and ``product_maker`` pair."""
    searches = f"""(
        SELECT *, regexp_extract_all(product_maker, '[^ ]+') AS needle,
               regexp_extract_all(listing_maker, '[^ ]+') AS haystack
        FROM (SELECT DISTINCT listing_maker, product_maker FROM {maker_pairs}))"""
    return f"(SELECT * RENAME (share AS block_score) FROM {with_containment(searches, rule)})"


def blocks(
    listing_makers: str, product_makers: str, rule: str = DOCUMENTED_RULE
) -> str:
    maker_pairs = f"""
        (SELECT DISTINCT listing_maker FROM {listing_makers})
        JOIN (SELECT DISTINCT product_maker FROM {product_makers})
        ON listing_maker <> '' AND product_maker <> ''"""
    return f"(SELECT * FROM {block_scores(maker_pairs, rule)} WHERE block_score > 0.8)"


def with_cheap_score(pairs: str) -> str:
    return f"""(
    SELECT *, contains(seller_text, maker_text) AS maker_in_maker,
           contains(title_text, maker_text) AS maker_in_title,
           contains(title_text, model_text) AS model_in_title,
           coalesce(contains(title_text, family_text), false) AS family_in_title,
           (4 * maker_in_maker::INT + maker_in_title::INT + model_in_title::INT
            + family_in_title::INT) / 2 AS cheap_score
    FROM {pairs})"""


def with_similarity(pairs: str, rule: str = DOCUMENTED_RULE) -> str:
    """Add the similarity score, its components and their match flags to the table ``pairs``."""
    searches = f"""(
        SELECT listing_id, product_id, title_tokens AS haystack, unnest(range(7)) AS kind,
               unnest([maker_tokens || family_tokens, maker_tokens || family_tokens || model_tokens,
                       family_tokens || model_tokens, maker_tokens || model_tokens,
                       maker_tokens, family_tokens, model_tokens]) AS needle
        FROM {pairs})"""
    return f"""(
    SELECT *, family IS NOT NULL AND shares[1] = 1 AS has_maker_family,
           family IS NOT NULL AND shares[2] = 1 AS has_maker_family_model,
           family IS NOT NULL AND shares[3] = 1 AS has_family_model,
           shares[4] = 1 AS has_maker_model,
           shares[5] >= 0.8 OR maker_tokens = [] AS has_maker,
           family IS NOT NULL AND (shares[6] >= 0.8 OR family_tokens = []) AS has_family,
           shares[7] >= 0.8 OR model_tokens = [] AS has_model,
           (2 * has_maker_family::INT + 5 * has_maker_family_model::INT + 3 * has_family_model::INT
            + 3 * has_maker_model::INT)::DOUBLE AS combination,
           has_maker::INT + has_model::INT / 2
            + CASE WHEN family IS NULL THEN 0 WHEN has_family THEN 1 ELSE -1 END AS presence,
           if(contains(seller_text, maker_lower), 0, -1)::DOUBLE AS penalty,
           combination + presence + penalty AS similarity
    FROM {pairs}
    JOIN (SELECT listing_id, product_id, list(share ORDER BY kind) AS shares
          FROM {with_containment(searches, rule)} GROUP BY ALL) USING (listing_id, product_id))"""


def winners(scored_pairs: str, *partition_by: str) -> str:
    """Select the top-scoring pair per listing within each ``partition_by`` group."""
    return f"""(
    SELECT * FROM {scored_pairs} QUALIFY row_number() OVER (
        PARTITION BY {", ".join(["listing_id", *partition_by])} ORDER BY similarity DESC, {TIE_BREAK_ORDER}) = 1)"""


def build_stage_ctes(
    listings: str = LISTINGS,
    products: str = "products",
    rule: str = DOCUMENTED_RULE,
    cheap_cutoff: float = 2.5,
    similarity_cutoff: float = 5.0,
) -> str:
    """Build one common table expression for each stage of the matching pipeline."""
    pairs = (
        "offered JOIN block USING (listing_maker) JOIN stocked USING (product_maker)"
    )
    return f"""
    offered AS MATERIALIZED {usable_listings(listings)},
    stocked AS MATERIALIZED {usable_products(products)},
    block AS MATERIALIZED {blocks("offered", "stocked", rule)},
    candidate AS NOT MATERIALIZED {with_cheap_score(pairs)},
    cheap AS MATERIALIZED (SELECT * FROM candidate WHERE cheap_score > {cheap_cutoff}),
    scored AS {with_similarity("cheap", rule)},
    qualified AS (SELECT * FROM scored WHERE similarity > {similarity_cutoff}),
    best AS {winners("qualified")}"""


def matches(**settings: str | float) -> str:
    """Select the best matches from the final stage of ``build_stage_ctes``."""
    columns = "listing_id, product_id, product_name, similarity"
    return f"(WITH {build_stage_ctes(**settings)} SELECT {columns} FROM best)"


def with_parsed_amount(listings: str = LISTINGS) -> str:
    """Add ``decimals`` (null for an unknown currency) and ``amount`` (null if invalid)."""
    parts = ", ".join(
        f"regexp_extract(price, '{_NUMBER_PATTERN}', {group}) AS {name}"
        for group, name in enumerate(
            ("signed", "whole", "fraction", "exponent"), start=1
        )
    )
    return f"""(
    SELECT * EXCLUDE (signed, whole, fraction, exponent, digits, power) FROM (
        SELECT *, trim(whole || fraction, '0') AS digits,
               coalesce(nullif(exponent, '')::DOUBLE, 0) + length(whole)
                - length(rtrim(whole || fraction, '0')) AS power,
               CASE WHEN whole || fraction = '' OR decimals IS NULL THEN NULL
                    WHEN digits = '' THEN 0
                    WHEN power >= -decimals AND power + length(digits) <= 15
                    THEN (signed || digits || repeat('0', power::INT + 3))::DECIMAL(30) * 0.001
               END::DECIMAL(18, 3) AS amount
        FROM (SELECT *, {parts} FROM {listings} LEFT JOIN currencies USING (currency))))"""


STAGE_CTES = build_stage_ctes()
TITLE_NGRAMS = """flatten([
    [array_to_string(title_tokens[i:i + more], '') FOR more IN range(3)]
    FOR i IN generate_series(1, len(title_tokens))])"""
PRICED_LISTINGS = f"(SELECT * FROM {with_parsed_amount()} WHERE amount IS NOT NULL)"
OFFERS = f"(SELECT * FROM {PRICED_LISTINGS} WHERE title IS NOT NULL AND manufacturer IS NOT NULL)"
LISTING_MAKERS = f"""(
    SELECT listing_maker, count(*) AS listing_count
    FROM (SELECT {maker_key("manufacturer")} AS listing_maker FROM {LISTINGS})
    WHERE listing_maker <> '' GROUP BY listing_maker)"""
PRODUCT_MAKERS = f"""(
    SELECT product_maker, count(*) AS product_count
    FROM (SELECT {maker_key("manufacturer")} AS product_maker FROM products)
    WHERE product_maker <> '' GROUP BY product_maker)"""
