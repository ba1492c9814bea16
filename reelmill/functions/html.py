"""Pick known elements out of ordinary, non-XML web pages, in the JVM.

A page is read once, token by token from its start, so what stands inside a comment, a script, a style sheet
or an attribute value is never taken for markup. Tag and attribute names match in any case; attributes may
come in any order, with either quote style or none. A class matches only as the attribute's whole value. All
repetition is possessive, so long pages neither backtrack nor exhaust the stack.
"""

from __future__ import annotations

import json
from html import unescape
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    concat,
    conv,
    decode,
    format_string,
    from_json,
    get,
    instr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from reelmill.functions.evaluation import let

_TAG_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE = (
    r"""[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)
_TAG_END = rf"(?:{_ATTRIBUTE})*+[\s/]*+>"
_CAPTURED_VALUE = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))?+"""

# The tokens of a page: text, and markup. A script or a style sheet is one token, with its content.
_TEXT = r"[^<]++|<(?![!?]|/?[A-Za-z])"
_RAW_TEXT_ELEMENT = "|".join(
    rf"<(?i:{tag}){_TAG_NAME_END}(?s:.*?)(?:</(?i:{tag})\s*+>|\z)"
    for tag in ("script", "style")
)
_MARKUP = rf"(?><!--(?s:.*?)(?:-->|\z)|{_RAW_TEXT_ELEMENT}|</?[A-Za-z][^\s/>]*+{_TAG_END}|<[!?][^>]*+>)"

# Elements without content, and those that keep an ``li`` inside a list item from ending that item.
_VOID_TAGS = "area base br col embed hr img input link meta param script source style track wbr".split()
_CONTAINER_TAGS = (
    "article aside blockquote div dl form menu nav ol section table ul".split()
)

# The named character references of HTML 4, and the numbers that browsers read as Windows-1252.
_HTML_ENTITIES = {name: chr(code) for name, code in name2codepoint.items()} | {
    "apos": "'"
}
_HTML_ENTITIES |= {f"#{code}": unescape(f"&#{code};") for code in range(0x80, 0xA0)}

_LIST_STATE_SCHEMA = """open array<struct<name: string, wanted: boolean, item: int>>,
                 items array<struct<css_class: string, value: string>>"""


def has_element(page: Column, tag: str, css_class: str) -> Column:
    """Whether the page has such an element. Most pages are settled by the substring test alone."""
    return page.contains(css_class) & page.rlike(
        _next_match_pattern(_start_tag_pattern(tag, css_class)) + _TAG_END
    )


def extract_attribute_values(
    page: Column, tag: str, css_class: str, attribute: str
) -> Column:
    """The attribute, as written, of each such element that has it, in page order."""
    opening = f"{_start_tag_pattern(tag, css_class)}(?={_skip_to_attribute_pattern(attribute)})"
    return _extract_captures(
        page,
        f"{_next_match_pattern(opening)}(?={_skip_to_attribute_pattern(attribute)}{_CAPTURED_VALUE}){_TAG_END}",
    )


def elements(page: Column, tag: str, css_class: str) -> Column:
    """The source of each such element, as far as the next start or end tag of its name."""
    return _extract_captures(
        page,
        f"{_skip_to_pattern(_start_tag_pattern(tag, css_class))}({_element_pattern(tag, ended_by=tag)})",
    )


def extract_attribute(element: Column, attribute: str) -> Column:
    """An attribute, as written, of one of ``elements``; null without it."""
    return get(
        _extract_captures(
            element,
            rf"\A<[^\s/>]++{_skip_to_attribute_pattern(attribute)}{_CAPTURED_VALUE}",
        ),
        0,
    )


def extract_text(element: Column) -> Column:
    """All decoded text inside one of ``elements``, at any depth."""
    return array_join(
        transform(
            _extract_captures(element, rf"\G{_MARKUP}*+((?:{_TEXT})++)"),
            _decode_entities,
        ),
        "",
    )


def extract_leading_text(element: Column) -> Column:
    """The decoded text of one of ``elements`` before any other markup; null if there is none."""
    return let(
        get(_extract_captures(element, rf"\A{_MARKUP}((?:{_TEXT})++)"), 0),
        _decode_entities,
    )


def extract_list_items(page: Column, css_class: str, value_tag: str) -> Column:
    """For the ``li`` children of every ``ul`` of a class: their ``css_class``, and their first ``value_tag``'s text.

    The tags from the first such list on are folded over a stack of open elements, so lists may nest to any
    depth. End tags may be left out.
    """
    rest = regexp_extract(
        page, rf"{_skip_to_pattern(_start_tag_pattern('ul', css_class))}((?s:.*+))", 1
    )
    tags = _extract_captures(
        rest,
        rf"\G(?:{_TEXT})*+({_element_pattern(value_tag, ended_by=f'{value_tag}|li|[uo]l')}|{_MARKUP})",
    )

    def step(state: Column, tag: Column) -> Column:
        is_wanted = tag.contains(css_class) & tag.rlike(
            rf"\A{_start_tag_pattern('ul', css_class)}"
        )
        name = lower(regexp_extract(tag, r"\A</?([A-Za-z][^\s/>]*)", 1))

        def after(name: Column) -> Column:
            return (
                when(name.isin("", *_VOID_TAGS), state)
                .when(
                    tag.startswith("</"),
                    state.withField("open", _pop_element(state["open"], name)),
                )
                .when(name == value_tag, _set_item_value(state, extract_text(tag)))
                .when(
                    name == "li",
                    _open_list_item(state, extract_attribute(tag, "class")),
                )
                .otherwise(_open_element(state, name, is_wanted))
            )

        return when((size(state["open"]) > 0) | is_wanted, let(name, after)).otherwise(
            state
        )

    return aggregate(
        tags, from_json(lit('{"open": [], "items": []}'), _LIST_STATE_SCHEMA), step
    )["items"]


def _push_element(stack: Column, name: Column, wanted: Column, item: Column) -> Column:
    """A stack has its innermost element first. ``item`` is the number of the list item that an element is."""
    return array_prepend(
        stack,
        struct(
            name.alias("name"), wanted.alias("wanted"), item.cast("int").alias("item")
        ),
    )


def _pop_element(stack: Column, name: Column) -> Column:
    """The stack without the innermost element of that name and all inside it, if there is one."""
    return F.slice(
        stack, array_position(stack["name"], name).cast("int") + 1, size(stack)
    )


def _is_in_list_item(state: Column) -> Column:
    return get(state["open"], 0)["name"].eqNullSafe("li")


def _open_element(state: Column, name: Column, is_wanted: Column) -> Column:
    opened = state.withField(
        "open", _push_element(state["open"], name, is_wanted, lit(None))
    )
    return when(_is_in_list_item(state) & ~name.isin(_CONTAINER_TAGS), state).otherwise(
        opened
    )


def _open_list_item(state: Column, css_class: Column) -> Column:
    def inside(parents: Column) -> Column:
        items = state["items"]
        is_child = parents[0]["wanted"]
        item = struct(
            coalesce(css_class, lit("")).alias("css_class"),
            lit(None).cast("string").alias("value"),
        )
        opened = _push_element(
            parents, lit("li"), lit(False), when(is_child, size(items))
        )
        items = when(is_child, array_append(items, item)).otherwise(items)
        return state.withField("open", opened).withField("items", items)

    return let(
        when(_is_in_list_item(state), _pop_element(state["open"], lit("li"))).otherwise(
            state["open"]
        ),
        inside,
    )


def _set_item_value(state: Column, text: Column) -> Column:
    def filled(item: Column, number: Column) -> Column:
        is_open = array_contains(state["open"]["item"], number)
        return item.withField("value", coalesce(item["value"], when(is_open, text)))

    return state.withField("items", transform(state["items"], filled))


def _decode_entities(text: Column) -> Column:
    """Decode character references, once. Unknown and unterminated ones stay as they are."""

    def character(name: Column) -> Column:
        in_hex = conv(regexp_extract(name, r"\A#[xX]0*([0-9A-Fa-f]{1,6})\z", 1), 16, 10)
        code = coalesce(in_hex, regexp_extract(name, r"\A#([0-9]+)\z", 1)).try_cast(
            "int"
        )
        return let(code, lambda number: looked_up(name, number))

    def looked_up(name: Column, code: Column) -> Column:
        is_character = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        numbered = when(
            is_character, decode(unhex(format_string("0000feff%08x", code)), "UTF-32")
        )
        known = from_json(lit(json.dumps(_HTML_ENTITIES)), "map<string, string>")
        return coalesce(
            try_element_at(known, coalesce(concat(lit("#"), code), name)), numbered
        )

    def piece(source: Column) -> Column:
        found = let(regexp_extract(source, r"\A&(#?\w++);", 1), character)
        return coalesce(concat(found, substr(source, instr(source, ";") + 1)), source)

    return when(
        text.contains("&"), array_join(transform(split(text, "(?=&)"), piece), "")
    ).otherwise(text)


def _extract_captures(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 1)


def _tokens_before_pattern(stop: str) -> str:
    return f"(?:{_TEXT}|(?!{stop}){_MARKUP})*+"


def _skip_to_pattern(opening: str) -> str:
    """Whole tokens, from the start or the previous match on, until ``opening`` comes."""
    return rf"\G{_tokens_before_pattern(opening)}(?={opening})"


def _next_match_pattern(opening: str) -> str:
    return rf"\G{_tokens_before_pattern(opening)}{opening}"


def _element_pattern(tag: str, ended_by: str) -> str:
    return f"{_start_tag_pattern(tag)}{_TAG_END}{_tokens_before_pattern(f'</?(?i:{ended_by}){_TAG_NAME_END}')}"


def _start_tag_pattern(tag: str, css_class: str | None = None) -> str:
    """A start tag as far as the end of its name, with the class checked by looking ahead."""
    start = f"<(?i:{tag}){_TAG_NAME_END}"
    if css_class is None:
        return start
    value = rf"\Q{css_class}\E"
    return rf"""{start}(?={_skip_to_attribute_pattern("class")}\s*+=\s*+(?:"{value}"|'{value}'|{value}(?=[\s>])))"""


def _skip_to_attribute_pattern(attribute: str) -> str:
    """Skip whole attributes as far as the end of this one's name."""
    name = rf"[\s/]*+(?i:{attribute})(?=[\s/>=])"
    return f"(?:(?!{name}){_ATTRIBUTE})*+{name}"
