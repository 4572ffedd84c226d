"""Extract the text of HTML elements by class, using regular expressions that run in the JVM.

Pages are rarely well-formed, so ``xpath`` cannot parse them. Instead, :func:`outline` normalizes every tag,
and :func:`extract_texts_by_class` selects elements from the result and finds their end tags.
All quantifiers are possessive, which avoids stack overflows on large pages.
"""

import json
from collections.abc import Callable
from html.entities import html5
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    get,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    try_element_at,
    unhex,
    when,
)

from ranktide.functions.arrays import let

# Two Unicode noncharacters delimit the tags in an outline, so that a stray "<" or ">" is treated as text.
_OPEN = "\ufdd0"
_CLOSE = "\ufdd1"

_ATTRIBUTE = (
    r"""[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)
_CLASS_NAME = r"[\s/]*+class\s*+=\s*+"
_CLASS_VALUE = r"""(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+))"""
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_SCRIPT_OR_STYLE = r"(script|style)(?=[\s/>])(?:[^<]++|<(?!/\1[\s/>]))*+[^>]*+>?"
_DECLARATION = r"[!?][^>]*+>?"
_TAG = (
    rf"(/?[a-z][^\s/>]*+)(?:(?!{_CLASS_NAME}){_ATTRIBUTE})*+"
    rf"(?:{_CLASS_NAME}{_CLASS_VALUE})?+(?:{_ATTRIBUTE})*+[\s/]*+>"
)
# An unterminated tag consumes the rest of the page, so that the regex scans for its end only once.
_UNFINISHED_TAG = "/?[a-z].*+"
_MARKUP = (
    rf"(?is)<(?:{_COMMENT}|{_SCRIPT_OR_STYLE}|{_DECLARATION}|{_TAG}|{_UNFINISHED_TAG})"
)
_OUTLINE_TAG = f"{_OPEN}$2 $3$4$5 {_CLOSE}"

# Matches an element's content in an outline, provided the next tag with the same name (group 1) is an end tag.
# Limiting the lookahead to 32 inner tags keeps matching linear in time.
_UP_TO_NEAR_END = rf"({_CLOSE}[^{_OPEN}]*+(?:{_OPEN}(?!/?(?i:\1) )[^{_OPEN}]*+){{0,32}}+){_OPEN}/(?i:\1) "
_INNER_TAG = f"{_OPEN}[^{_CLOSE}]*+{_CLOSE}"

# Spark map lookups are linear scans, so put the most common references (those with low code points) first.
_NAMED_REFERENCES = {
    f"&{name}": text for name, text in sorted(html5.items(), key=lambda item: item[1])
}
_BARE_REFERENCES = {
    name: text for name, text in _NAMED_REFERENCES.items() if not name.endswith(";")
}
_BARE_REFERENCE = "|".join(sorted(_BARE_REFERENCES, key=len, reverse=True))
_REFERENCE_OR_TEXT = r"&#[xX]\p{XDigit}+;?|&#\d+;?|&\w*+;?|[^&]+"

# Browsers decode references 128 to 159 as Windows-1252, so "&#150;" is a dash rather than a control character.
_WINDOWS_CHARACTERS = bytes(range(128, 160)).decode("cp1252", errors="ignore")
_WINDOWS_NUMBERS = _WINDOWS_CHARACTERS.encode("cp1252").decode("latin-1")


def outline(html: Column) -> Column:
    """Normalize HTML into a struct of ``text`` (with delimited tags) and ``ambiguous`` (input contained a delimiter).

    Comments, scripts and styles are removed, and each tag is reduced to its name and classes.
    """
    has_delimiters = html.contains(_OPEN) | html.contains(_CLOSE)
    return struct(
        regexp_replace(html, _MARKUP, _OUTLINE_TAG).alias("text"),
        has_delimiters.alias("ambiguous"),
    )


def extract_texts_by_class(
    page_outline: Column, class_name: str, first_only: bool = False
) -> Column:
    """Return the text of each element that has ``class_name`` as a whole class token, in document order.

    The fast path assumes an element ends at the next tag with the same name. If that fails for any element,
    extraction falls back to pairing all tags on the page.
    """

    def apply_limit(elements: Column) -> Column:
        return F.slice(elements, 1, 1) if first_only else elements

    def extract_contents(page: Column) -> Column:
        def resolve_matches(near: Column) -> Column:
            use_fast_path = ~(page["ambiguous"] | array_contains(near, ""))
            fallback = let(
                split(page["text"], _OPEN),
                lambda tokens: _extract_balanced_contents(
                    tokens, class_name, apply_limit
                ),
            )
            return when(use_fast_path, transform(near, _strip_tags)).otherwise(fallback)

        start_tag = rf"{_OPEN}([a-zA-Z][^ ]*+)(?=[^{_CLOSE}]*?\s\Q{class_name}\E\s)[^{_CLOSE}]*+"
        return let(
            apply_limit(
                regexp_extract_all(
                    page["text"], lit(f"{start_tag}(?={_UP_TO_NEAR_END}|)"), 2
                )
            ),
            resolve_matches,
        )

    texts = transform(
        let(page_outline, extract_contents),
        lambda text: _collapse_whitespace(decode_references(text)),
    )
    return coalesce(texts, array().cast("array<string>"))


def decode_references(text: Column) -> Column:
    """Decode numeric and named character references in a single pass, so ``&amp;lt;`` becomes ``&lt;``."""
    pieces = regexp_extract_all(text, lit(_REFERENCE_OR_TEXT), 0)
    return when(
        text.contains("&"), array_join(transform(pieces, _decode_piece), "")
    ).otherwise(text)


def _tag(token: Column) -> Column:
    return substring_index(token, _CLOSE, 1)


def _strip_tags(near: Column) -> Column:
    content = substr(near, lit(2))
    return when(
        near.contains(_OPEN), regexp_replace(content, _INNER_TAG, "")
    ).otherwise(content)


def _extract_balanced_contents(
    tokens: Column, class_name: str, apply_limit: Callable[[Column], Column]
) -> Column:
    """Extract the contents of elements with ``class_name``, limited by ``apply_limit``.

    Each token holds a tag and the text that follows it.
    """

    def has_class(element: Column) -> Column:
        token = tokens[element["start"]]
        return token.contains(class_name) & _tag(token).rlike(rf"\s\Q{class_name}\E\s")

    def extract_content(element: Column) -> Column:
        token_indices = sequence(element["start"], element["end"] - 1)
        return array_join(
            transform(
                token_indices, lambda index: substring_index(tokens[index], _CLOSE, -1)
            ),
            "",
        )

    return transform(
        apply_limit(sort_array(F.filter(_elements(tokens), has_class))), extract_content
    )


def _elements(tokens: Column) -> Column:
    """Pair each start tag with its end tag, at any nesting depth. An unclosed element ends at the next tag.

    Among tags with the same name, the depth is the number of preceding start tags minus the number of end tags. An
    end tag matches the last start tag at its depth, so sorting by name and depth makes the two adjacent.
    """

    def parse_tag(token: Column, index: Column) -> Column:
        name = substring_index(substring_index(token, " ", 1), "/", -1)
        name = translate(name, ascii_uppercase, ascii_lowercase)
        return struct(
            name.alias("name"), index.alias("at"), token.startswith("/").alias("closes")
        )

    def add_depths(indexed_tags: Column) -> Column:
        def with_depth(tag: Column, depth: Column) -> Column:
            name, index, is_end_tag = (
                tag[field].alias(field) for field in ("name", "at", "closes")
            )
            return struct(name, depth.alias("depth"), index, is_end_tag)

        start_tags = F.filter(indexed_tags, lambda tag: ~tag["closes"])
        end_tags = F.filter(indexed_tags, lambda tag: tag["closes"])
        return concat(
            transform(
                start_tags,
                lambda tag, starts_before: with_depth(
                    tag, 2 * starts_before - tag["before"]
                ),
            ),
            transform(
                end_tags,
                lambda tag, ends_before: with_depth(
                    tag, tag["before"] - 2 * ends_before - 1
                ),
            ),
        )

    def pair_tags(tags: Column) -> Column:
        def build_element(tag: Column, index: Column) -> Column:
            next_tag = get(tags, index + 1)
            is_matching_end = (next_tag["name"] == tag["name"]) & (
                next_tag["depth"] == tag["depth"]
            )
            end = when(is_matching_end, next_tag["at"]).otherwise(tag["at"] + 1)
            return when(
                ~tag["closes"], struct(tag["at"].alias("start"), end.alias("end"))
            )

        return array_compact(transform(tags, build_element))

    # Skip the first token (the text before any tag) and unnamed tokens (placeholders for removed markup).
    sorted_tags = sort_array(
        F.filter(
            transform(tokens, parse_tag),
            lambda tag: (tag["at"] > 0) & (tag["name"] != ""),
        )
    )
    indexed_tags = transform(
        sorted_tags, lambda tag, index: tag.withField("before", index)
    )
    return let(sort_array(let(indexed_tags, add_depths)), pair_tags)


def _collapse_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, r"[\s\u00a0]+", " "))


def _decode_piece(piece: Column) -> Column:
    def decode_prefix(bare_reference: Column) -> Column:
        """Decode a legacy named reference, which needs no semicolon, and keep any text that follows it."""
        return concat(
            _lookup_reference(_BARE_REFERENCES, bare_reference),
            substr(piece, length(bare_reference) + 1),
        )

    hexadecimal = conv(regexp_extract(piece, r"[xX]0*(\p{XDigit}{1,6});?\z", 1), 16, 10)
    decimal = regexp_extract(piece, r"\d+", 0)
    code_point = (
        when(piece.rlike("[xX]"), hexadecimal).otherwise(decimal).try_cast("int")
    )
    named_value = coalesce(
        _lookup_reference(_NAMED_REFERENCES, piece),
        let(regexp_extract(piece, _BARE_REFERENCE, 0), decode_prefix),
    )
    return (
        when(~piece.startswith("&"), piece)
        .when(piece.startswith("&#"), _code_point_to_char(code_point))
        .otherwise(coalesce(named_value, piece))
    )


def _lookup_reference(references: dict[str, str], name: Column) -> Column:
    return try_element_at(
        from_json(lit(json.dumps(references)), "map<string,string>"), name
    )


def _code_point_to_char(code_point: Column) -> Column:
    """Convert a code point to its character, or U+FFFD if it is invalid. Spark's ``chr`` only supports up to 255."""
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    utf32 = unhex(concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0")))
    character = translate(
        decode(utf32, "UTF-32"), _WINDOWS_NUMBERS, _WINDOWS_CHARACTERS
    )
    return when(is_valid, character).otherwise("\ufffd")
