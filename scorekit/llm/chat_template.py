"""A small, closed template language for conversations, compiled to closures.

Templates hold text, ``{{ expression }}`` and the tags ``for .. in``, ``if /
elif / else`` and ``generation``, which marks what a model should learn to
write.  Expressions know names, fields of a message, strings, numbers, ``+``,
``==``, ``!=``, ``and``, ``or``, ``not`` and the filters given to ``compile``;
nothing reaches Python objects.  A template is parsed into a tree, constant
parts are folded, and each node becomes one closure that yields (text, marked).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

_PARTS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}|\{#.*?#\}", re.S)
_TOKEN = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[-+|().\[\]]))""")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template is malformed, or asks for something it may not have."""


class _Expression:
    """Recursive-descent parser; nodes are tuples (kind, ...)."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            if not (m := _TOKEN.match(source, at)):
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()
        self.tokens.append(("end", ""))

    def take(self, *values: str) -> str | None:
        if self.tokens[0][0] in ("sign", "name") and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def need(self, *values: str) -> str:
        if (found := self.take(*values)) is None:
            raise TemplateError(f"expected {' or '.join(values)} before {self.tokens[0][1]!r}")
        return found

    def name(self) -> str:
        kind, value = self.tokens.pop(0)
        if kind != "name":
            raise TemplateError(f"expected a name, not {value!r}")
        return value

    def whole(self) -> tuple:
        node = self.either()
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def either(self) -> tuple:
        node = self.both()
        while self.take("or"):
            node = ("or", node, self.both())
        return node

    def both(self) -> tuple:
        node = self.compared()
        while self.take("and"):
            node = ("and", node, self.compared())
        return node

    def compared(self) -> tuple:
        if self.take("not"):
            return "not", self.compared()
        node = self.sum()
        if sign := self.take("==", "!="):
            node = (sign, node, self.sum())
        return node

    def sum(self) -> tuple:
        node = self.filtered()
        while self.take("+"):
            node = ("+", node, self.filtered())
        return node

    def filtered(self) -> tuple:
        node = self.value()
        while sign := self.take(".", "[", "|"):
            if sign == "|":
                node = ("filter", node, self.name())
            elif sign == ".":
                node = ("field", node, ("constant", self.name()))
            else:
                node = ("field", node, self.either())
                self.need("]")
        return node

    def value(self) -> tuple:
        kind, value = self.tokens.pop(0)
        if kind == "text":
            return "constant", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), value[1:-1], flags=re.S)
        if kind == "number":
            return "constant", int(value)
        if kind == "name":
            return ("constant", value == "true") if value in ("true", "false") else ("name", value)
        if value == "(":
            node = self.either()
            self.need(")")
            return node
        raise TemplateError(f"unexpected {value!r}")


def parse(source: str) -> tuple:
    """The syntax tree: ("all", nodes) of text, write, for, if and generation nodes."""
    levels: list[tuple] = [("top", [], None)]
    at = 0
    for m in _PARTS.finditer(source):
        levels[-1][1].append(("text", source[at:m.start()]))
        at = m.end()
        if m[1] is not None:
            levels[-1][1].append(("write", _Expression(m[1]).whole()))
        elif m[2] is not None:
            _tag(_Expression(m[2]), levels)
    levels[-1][1].append(("text", source[at:]))
    if len(levels) > 1:
        raise TemplateError(f"{levels[-1][0]} is not closed")
    return "all", levels[0][1]


def _tag(e: _Expression, levels: list[tuple]) -> None:
    word = e.name()
    if word == "for":
        name = e.name()
        e.need("in")
        levels.append(("for", [], (name, e.whole())))
    elif word == "if":
        levels.append(("if", [], [(e.whole(), None)]))
    elif word in ("elif", "else") and levels[-1][0] == "if":
        _, body, tests = levels.pop()
        tests[-1] = (tests[-1][0], ("all", body))
        tests.append((e.whole() if word == "elif" else ("constant", True), None))
        levels.append(("if", [], tests))
    elif word == "generation":
        levels.append(("generation", [], None))
    elif word == "end" + levels[-1][0]:
        kind, body, head = levels.pop()
        if kind == "if":
            head[-1] = (head[-1][0], ("all", body))
            node = ("if", head)
        else:
            node = ("for", *head, ("all", body)) if kind == "for" else ("generation", ("all", body))
        levels[-1][1].append(node)
    else:
        raise TemplateError(f"unexpected tag {word!r}")


def fold(node: tuple, filters: dict[str, Callable]) -> tuple:
    """The same tree with constant expressions computed, decided branches
    chosen and neighbouring texts joined."""
    kind = node[0]
    if kind in ("+", "==", "!=", "and", "or", "not", "filter", "field"):
        node = (kind, *[fold(x, filters) if isinstance(x, tuple) else x for x in node[1:]])
        if kind != "field" and all(x[0] == "constant" for x in node[1:] if isinstance(x, tuple)):
            return "constant", _evaluate(node, filters)({})
    elif kind == "write":
        inner = fold(node[1], filters)
        return ("text", _text(inner[1])) if inner[0] == "constant" else ("write", inner)
    elif kind == "for":
        return "for", node[1], fold(node[2], filters), fold(node[3], filters)
    elif kind == "generation":
        return "generation", fold(node[1], filters)
    elif kind == "if":
        tests = [(fold(t, filters), fold(body, filters)) for t, body in node[1]]
        tests = [t for t in tests if t[0][0] != "constant" or t[0][1]]
        sure = next((i for i, t in enumerate(tests) if t[0][0] == "constant"), len(tests))
        return tests[0][1] if sure == 0 and tests else ("if", tests[:sure + 1])
    elif kind == "all":
        out: list[tuple] = []
        for x in (fold(x, filters) for x in node[1]):
            for y in x[1] if x[0] == "all" else [x]:
                if y[0] == "text" and out and out[-1][0] == "text":
                    out[-1] = ("text", out[-1][1] + y[1])
                elif y not in (("text", ""), ("if", [])):
                    out.append(y)
        return "all", out
    return node


def _text(value) -> str:
    return "" if value is None else str(value)


def _evaluate(node: tuple, filters: dict[str, Callable]) -> Callable[[dict], object]:
    kind = node[0]
    if kind == "constant":
        return lambda scope: node[1]
    if kind == "name":
        return lambda scope: scope.get(node[1])
    if kind == "filter":
        if node[2] not in filters:
            raise TemplateError(f"unknown filter {node[2]!r}")
        inner, function = _evaluate(node[1], filters), filters[node[2]]
        return lambda scope: function(_text(inner(scope)))
    a = _evaluate(node[1], filters)
    if kind == "not":
        return lambda scope: not a(scope)
    b = _evaluate(node[2], filters)
    if kind == "field":
        def field(scope):
            holder = a(scope)
            if not isinstance(holder, dict):
                raise TemplateError("only messages have fields")
            return holder.get(b(scope))
        return field
    if kind == "+":
        def add(scope):
            x, y = a(scope), b(scope)
            return x + y if isinstance(x, int) and isinstance(y, int) else _text(x) + _text(y)
        return add
    return {"==": lambda scope: a(scope) == b(scope), "!=": lambda scope: a(scope) != b(scope),
            "and": lambda scope: a(scope) and b(scope), "or": lambda scope: a(scope) or b(scope)}[kind]


Renderer = Callable[[dict, bool], Iterator[tuple[str, bool]]]


def _render(node: tuple, filters: dict[str, Callable]) -> Renderer:
    kind = node[0]
    if kind == "text":
        return lambda scope, marked: iter([(node[1], marked)])
    if kind == "write":
        value = _evaluate(node[1], filters)
        return lambda scope, marked: iter([(_text(value(scope)), marked)])
    if kind == "generation":
        inner = _render(node[1], filters)
        return lambda scope, marked: inner(scope, True)
    if kind == "for":
        items, body = _evaluate(node[2], filters), _render(node[3], filters)

        def loop(scope, marked):
            for i, item in enumerate(items(scope) or ()):       # items may be a stream
                yield from body({**scope, node[1]: item, "loop": {"index": i + 1, "first": i == 0}}, marked)
        return loop
    if kind == "if":
        tests = [(_evaluate(t, filters), _render(body, filters)) for t, body in node[1]]
        return lambda scope, marked: next((body(scope, marked) for test, body in tests if test(scope)), iter(()))
    parts = [_render(x, filters) for x in node[1]]

    def run(scope, marked):
        for part in parts:
            yield from part(scope, marked)
    return run


def compile_template(source: str, filters: dict[str, Callable[[str], str]]) -> Callable[..., Iterator[tuple[str, bool]]]:
    """A function of the template's variables that yields (text, marked) parts."""
    render = _render(fold(parse(source), filters), filters)
    return lambda **variables: render(variables, False)
