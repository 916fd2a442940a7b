"""A small sandboxed template language, compiled to Python closures.

    {{ turn.role | escape }}           the value of an expression, through filters
    {% for turn in turns %} {% endfor %}
    {% if turn.role == "assistant" %} {% else %} {% endif %}
    {% generation %} {% endgeneration %}   marks text that a model should learn to write

Expressions are names, ``name.field``, quoted strings, ``==`` and ``!=``.  Nothing else can be reached: no calls, no
attributes of Python objects, only fields of dictionaries and the given filters.  ``compile_template`` parses the source
into a tree, folds what is constant, and returns a function from variables to (text, is generation) pieces.  Loops read
their sequence lazily, so output streams.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

Piece = tuple[str, bool]
Filters = dict[str, Callable[[str], str]]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_OPERAND = re.compile(r"""\s*("[^"]*"|'[^']*'|[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)?)\s*""")


class TemplateError(ValueError):
    """The template does not follow the language."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str
    part: str | None = None


@dataclass(frozen=True)
class Compare:
    left: object
    right: object
    equal: bool


@dataclass(frozen=True)
class Filtered:
    value: object
    filter: str


@dataclass(frozen=True)
class Write:
    value: object


@dataclass(frozen=True)
class Loop:
    variable: str
    over: Name
    body: tuple = ()


@dataclass(frozen=True)
class Branch:
    test: object
    body: tuple = ()
    other: tuple = ()


@dataclass(frozen=True)
class Generation:
    body: tuple = ()


def _operand(source: str, at: int = 0) -> tuple[object, int]:
    found = _OPERAND.match(source, at)
    if not found:
        raise TemplateError(f"expected a name or a quoted string: {source.strip()!r}")
    text = found[1]
    return (Constant(text[1:-1]) if text[0] in "\"'" else Name(*text.split("."))), found.end()


def _expression(source: str, filters: Filters) -> object:
    value, at = _operand(source)
    if source[at : at + 2] in ("==", "!="):
        other, end = _operand(source, at + 2)
        value, at = Compare(value, other, source[at] == "="), end
    for name in source[at:].split("|")[1:] if source[at:].startswith("|") else []:
        if name.strip() not in filters:
            raise TemplateError(f"unknown filter {name.strip()!r}")
        value, at = Filtered(value, name.strip()), len(source)
    if source[at:].strip():
        raise TemplateError(f"cannot read {source[at:].strip()!r}")
    return value


def parse(source: str, filters: Filters) -> tuple:
    """The tree of a template: a tuple of nodes."""
    open_nodes: list[tuple[object, list]] = [(None, [])]
    at = 0
    for tag in _TAG.finditer(source):
        if tag.start() > at:
            open_nodes[-1][1].append(Write(Constant(source[at : tag.start()])))
        at = tag.end()
        if tag[1] is not None:
            open_nodes[-1][1].append(Write(_expression(tag[1], filters)))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word == "for" and (head := re.fullmatch(r"(\w+)\s+in\s+(\w+)", rest.strip())):
            open_nodes.append((Loop(head[1], Name(head[2])), []))
        elif word == "if":
            open_nodes.append((Branch(_expression(rest, filters)), []))
        elif word == "generation":
            open_nodes.append((Generation(), []))
        elif word == "else" and isinstance(open_nodes[-1][0], Branch):
            node, body = open_nodes.pop()
            open_nodes.append((("else", replace(node, body=tuple(body))), []))
        elif word in ("endfor", "endif", "endgeneration") and len(open_nodes) > 1:
            node, body = open_nodes.pop()
            if isinstance(node, tuple) and word == "endif":
                node = replace(node[1], other=tuple(body))
            elif isinstance(node, {"endfor": Loop, "endif": Branch, "endgeneration": Generation}[word]):
                node = replace(node, body=tuple(body))
            else:
                raise TemplateError(f"{word} closes another block")
            open_nodes[-1][1].append(node)
        else:
            raise TemplateError(f"unknown or misplaced tag {tag[2].strip()!r}")
    if len(open_nodes) > 1:
        raise TemplateError("a block is not closed")
    return (*open_nodes[0][1], *([Write(Constant(source[at:]))] if source[at:] else []))


def fold(nodes: tuple, filters: Filters) -> tuple:
    """The same tree with constant expressions computed, constant branches chosen and neighbouring texts joined."""

    def value(x: object) -> object:
        if isinstance(x, Filtered):
            inner = value(x.value)
            return Constant(filters[x.filter](inner.value)) if isinstance(inner, Constant) else Filtered(inner, x.filter)
        if isinstance(x, Compare) and isinstance(x.left, Constant) and isinstance(x.right, Constant):
            return Constant((x.left.value == x.right.value) == x.equal)
        return x

    out: list = []
    for node in nodes:
        if isinstance(node, Branch):
            test, body, other = value(node.test), fold(node.body, filters), fold(node.other, filters)
            new = (body if test.value else other) if isinstance(test, Constant) else (Branch(test, body, other),)
        elif isinstance(node, (Loop, Generation)):
            new = (replace(node, body=fold(node.body, filters)),)
        else:
            new = (Write(value(node.value)),)
        for x in new:
            if out and all(isinstance(y, Write) and isinstance(y.value, Constant) for y in (x, out[-1])):
                out[-1] = Write(Constant(f"{out[-1].value.value}{x.value.value}"))
            else:
                out.append(x)
    return tuple(out)


def compile_template(source: str, filters: Filters | None = None) -> Callable[[dict], Iterator[Piece]]:
    """A function that renders the template for given variables as (text, is generation) pieces."""
    filters = filters or {}

    def evaluator(x: object) -> Callable[[dict], object]:
        if isinstance(x, Constant):
            return lambda scope: x.value
        if isinstance(x, Name):
            return (lambda scope: scope[x.name]) if x.part is None else (lambda scope: scope[x.name][x.part])
        if isinstance(x, Filtered):
            inner, change = evaluator(x.value), filters[x.filter]
            return lambda scope: change(inner(scope))
        left, right = evaluator(x.left), evaluator(x.right)
        return lambda scope: (left(scope) == right(scope)) == x.equal

    def block(nodes: tuple, marked: bool) -> Callable[[dict], Iterator[Piece]]:
        steps = [step(node, marked) for node in nodes]

        def run(scope: dict) -> Iterator[Piece]:
            for one in steps:
                yield from one(scope)

        return run

    def step(node: object, marked: bool) -> Callable[[dict], Iterator[Piece]]:
        if isinstance(node, Write):
            written = evaluator(node.value)
            return lambda scope: ((str(written(scope)), marked),)
        if isinstance(node, Generation):
            return block(node.body, True)
        if isinstance(node, Branch):
            test, body, other = evaluator(node.test), block(node.body, marked), block(node.other, marked)
            return lambda scope: body(scope) if test(scope) else other(scope)
        over, body = evaluator(node.over), block(node.body, marked)

        def loop(scope: dict) -> Iterator[Piece]:
            for item in over(scope):
                yield from body(scope | {node.variable: item})

        return loop

    return block(fold(parse(source, filters), filters), False)
