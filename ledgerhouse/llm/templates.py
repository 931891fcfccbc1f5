"""Chat template compiler: parses source into a syntax tree, folds constants and compiles the tree to Python closures.

    {{ expression }}                                      outputs a value
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}        required exactly once, at the top level
    {% generation %} ... {% endgeneration %}              marks the text the model is trained to generate
    {# comment #}                                         a `-` just inside a tag trims the adjacent whitespace

Expressions use a subset of Python syntax: literals, tuples, comparisons, `and`, `or`, `not`, `if ... else`, `+`, `-`,
`%`, the `FUNCTIONS`, the supplied constants and, inside the loop, the `LOOP_VARIABLES`. This sandboxes the template:
nothing is passed to `eval`, there is no attribute access, and rendering time is linear in the conversation length.

Message content is escaped on output, so only the template itself can emit a control string.
Template literals and constants are emitted verbatim, even when concatenated with message content using `+`.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any

LOOP_VARIABLES = (
    "message.role",
    "message.text",
    "loop.index",
    "loop.length",
    "loop.first",
    "loop.last",
)
FUNCTIONS = {
    "lower": str.lower,
    "upper": str.upper,
    "title": str.title,
    "trim": str.strip,
    "length": len,
    "one_line": lambda text: str.replace(text, "%", "%25").replace("\n", "%0A"),
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}
_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: tuple[Node, ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional expression or an `if` statement."""

    test: Node
    then: Node
    otherwise: Node


@dataclass(frozen=True)
class BoolOp:
    """Short-circuit operator: `first` if its truthiness is `stops_on` (true for `or`, false for `and`), else `second`."""

    stops_on: bool
    first: Node
    second: Node


@dataclass(frozen=True)
class Text:
    """Literal template text, emitted without escaping."""

    text: str


@dataclass(frozen=True)
class Output:
    value: Node


@dataclass(frozen=True)
class Generation:
    body: Node


@dataclass(frozen=True)
class Block:
    parts: tuple[Node, ...]


type Node = Constant | Variable | Call | Conditional | BoolOp | Text | Output | Generation | Block


def _convert_expression(node: ast.expr) -> Node:
    match node:
        case ast.Constant(str() | int() as value):
            return Constant(value)
        case ast.Name() | ast.Attribute(ast.Name()):
            return Variable(ast.unparse(node))
        case ast.Tuple(items) | ast.List(items):
            return Call(lambda *values: values, tuple(map(_convert_expression, items)))
        case ast.UnaryOp(ast.Not(), operand):
            return Call(_OPERATORS[ast.Not], (_convert_expression(operand),))
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return Call(
                _OPERATORS[type(op)],
                (_convert_expression(left), _convert_expression(right)),
            )
        case ast.BoolOp(op, values):
            return reduce(
                partial(BoolOp, isinstance(op, ast.Or)),
                map(_convert_expression, values),
            )
        case ast.IfExp(test, then, otherwise):
            return Conditional(*map(_convert_expression, (test, then, otherwise)))
        case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
            return Call(FUNCTIONS[name], (_convert_expression(argument),))
    raise TemplateError(f"a template may not use {ast.unparse(node)}")


def _parse_expression(source: str) -> Node:
    try:
        return _convert_expression(ast.parse(source, mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"cannot read the expression {source!r}") from error


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (keyword, content) tokens. The keyword is '' for plain text, '{{' for expressions and '}}' at EOF."""
    source = re.sub(r"-([%}#]\})\s*", r"\1", re.sub(r"\s*(\{[{%#])-", r"\1", source))
    for index, segment in enumerate(_TAG.split(source)):
        if index % 2 == 0:
            if re.search(r"\{[{%#]", segment):
                raise TemplateError(f"a tag is never closed in {segment!r}")
            yield "", segment
        elif segment.startswith("{{"):
            yield "{{", segment[2:-2].strip()
        elif segment.startswith("{%"):
            keyword, *rest = segment[2:-2].split(maxsplit=1) or [segment]
            yield keyword, "".join(rest).strip()
    yield "}}", ""


def _parse_until(
    tokens: Iterator[tuple[str, str]], *end_keywords: str
) -> tuple[Node, str, str]:
    """Parse statements up to one of `end_keywords`. Return the block, the matched keyword and its content."""
    statements = []
    while True:
        keyword, content = next(tokens)
        if keyword in end_keywords:
            return Block(tuple(statements)), keyword, content
        match keyword:
            case "":
                statements.append(Text(content))
            case "{{":
                statements.append(Output(_parse_expression(content)))
            case "if":
                statements.append(_parse_conditional(tokens, content))
            case "generation":
                statements.append(Generation(_parse_until(tokens, "endgeneration")[0]))
            case _:
                raise TemplateError(
                    f"expected {end_keywords[-1]}, not {keyword}".replace(
                        "}}", "the end"
                    )
                )


def _parse_conditional(tokens: Iterator[tuple[str, str]], test: str) -> Conditional:
    then, end_keyword, content = _parse_until(tokens, "elif", "else", "endif")
    if end_keyword == "elif":
        return Conditional(
            _parse_expression(test), then, _parse_conditional(tokens, content)
        )
    return Conditional(
        _parse_expression(test),
        then,
        _parse_until(tokens, "endif")[0] if end_keyword == "else" else Text(""),
    )


def parse(source: str) -> tuple[Node, Node, Node]:
    """Return syntax trees for the sections before, inside and after the message loop."""
    tokens = _tokenize(source)
    before, _, loop_header = _parse_until(tokens, "for")
    if loop_header.split() != ["message", "in", "messages"]:
        raise TemplateError("the only loop is `for message in messages`")
    return before, _parse_until(tokens, "endfor")[0], _parse_until(tokens, "}}")[0]


def _merge_nodes(nodes: Sequence[Node]) -> Node:
    merged = []
    for node in (
        inner
        for outer in nodes
        for inner in (outer.parts if isinstance(outer, Block) else [outer])
    ):
        if merged and isinstance(node, Text) and isinstance(merged[-1], Text):
            merged[-1] = Text(merged[-1].text + node.text)
        elif node != Text(""):
            merged.append(node)
    return (
        Block(tuple(merged)) if len(merged) > 1 else merged[0] if merged else Text("")
    )


def _has_literal(value: Node) -> bool:
    """Return whether the expression's result may include a string literal from the template."""
    match value:
        case (
            Call(operator.add, (left, right))
            | Conditional(_, left, right)
            | BoolOp(_, left, right)
        ):
            return _has_literal(left) or _has_literal(right)
    return isinstance(value, Constant) and isinstance(value.value, str)


def _to_output_node(value: Node) -> Node:
    """Convert a constant-folded expression to an output statement, leaving template literals unescaped."""
    match value:
        case Constant(literal):
            return Text(str(literal))
        case Conditional(test, then, otherwise):
            return Conditional(test, _to_output_node(then), _to_output_node(otherwise))
        case BoolOp(stops_on, first, second):
            return Conditional(
                first,
                *map(_to_output_node, (first, second) if stops_on else (second, first)),
            )
        case Call(operator.add, operands) if _has_literal(value):
            return _merge_nodes([_to_output_node(operand) for operand in operands])
    return Output(value)


def fold_constants(
    tree: Node, constants: Mapping[str, Any], variables: Sequence[str] = ()
) -> Node:
    """Evaluate expressions that don't depend on `variables`, eliminate dead branches and merge adjacent text."""

    def fold_node(node: Node) -> Node:
        match node:
            case Variable(name) if name not in variables:
                if name not in constants:
                    raise TemplateError(f"{name} is not known here")
                return Constant(constants[name])
            case Call(function, arguments):
                arguments = tuple(map(fold_node, arguments))
                if all(isinstance(argument, Constant) for argument in arguments):
                    return Constant(
                        function(*(argument.value for argument in arguments))
                    )
                return Call(function, arguments)
            case Conditional(test, then, otherwise):
                if isinstance(test := fold_node(test), Constant):
                    return fold_node(then if test.value else otherwise)
                return Conditional(test, fold_node(then), fold_node(otherwise))
            case BoolOp(stops_on, first, second):
                if isinstance(first := fold_node(first), Constant):
                    return first if bool(first.value) == stops_on else fold_node(second)
                return BoolOp(stops_on, first, fold_node(second))
            case Output(value):
                return _to_output_node(fold_node(value))
            case Generation(body):
                return Generation(fold_node(body))
            case Block(parts):
                return _merge_nodes([fold_node(part) for part in parts])
        return node

    try:
        return fold_node(tree)
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"a constant expression fails: {error}") from error


class ControlStringEscaper:
    """Escapes control strings by adding a backslash between their first two characters, even if already escaped."""

    def __init__(self, prefixes: Sequence[str]) -> None:
        if not prefixes or any(
            len(prefix) != 2 or "\\" in prefix for prefix in prefixes
        ):
            raise TemplateError(
                "control strings are given by their first two characters, neither a backslash"
            )
        char_pairs = [tuple(map(re.escape, prefix)) for prefix in prefixes]
        self._gap = re.compile(
            "|".join(rf"{first}(?=\\*{second})" for first, second in char_pairs)
        )
        self._added = re.compile(
            "|".join(rf"(?<={first})\\(?=\\*{second})" for first, second in char_pairs)
        )

    def escape(self, text: str) -> str:
        return self._gap.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._added.sub("", text)


@dataclass
class _RenderState:
    """State shared by the closures: loop variables, accumulated output and its `last` non-backslash character."""

    variables: dict[str, Any] = field(default_factory=dict)
    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0
    last: str = ""

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)
        self.last = text.rstrip("\\")[-1:] or self.last

    def write_escaped(self, text: str, escape: Callable[[str], str]) -> None:
        """Write text, escaped so it can neither contain a control string nor complete one begun by earlier output."""
        self.write(escape(self.last + text)[len(self.last) :])

    def generate(self, body: Callable[[_RenderState], Any]) -> None:
        start = self.length
        n_prior_spans = len(self.spans)
        body(self)
        self.spans[n_prior_spans:] = [(start, self.length)]


def _compile_node(
    node: Node, escape: Callable[[str], str]
) -> Callable[[_RenderState], Any]:
    match node:
        case Constant(value):
            return lambda _: value
        case Variable(name):
            return lambda state: state.variables[name]
        case Text(text):
            return lambda state: state.write(text)
        case Call(function, arguments):
            compiled_args = [_compile_node(argument, escape) for argument in arguments]
            return lambda state: function(*[arg(state) for arg in compiled_args])
        case Conditional():
            test, then, otherwise = (
                _compile_node(part, escape)
                for part in (node.test, node.then, node.otherwise)
            )
            return lambda state: then(state) if test(state) else otherwise(state)
        case BoolOp(stops_on):
            first = _compile_node(node.first, escape)
            second = _compile_node(node.second, escape)
            return lambda state: (
                result if bool(result := first(state)) == stops_on else second(state)
            )
        case Output():
            evaluate = _compile_node(node.value, escape)
            return lambda state: state.write_escaped(str(evaluate(state)), escape)
        case Generation():
            body = _compile_node(node.body, escape)
            return lambda state: state.generate(body)
        case Block(parts):
            steps = [_compile_node(part, escape) for part in parts]
            return lambda state: [step(state) for step in steps]


class ChatTemplate:
    """A compiled chat template. `control_openers` are the two-character prefixes of its control strings."""

    def __init__(
        self,
        source: str,
        control_openers: Sequence[str] = ("<|",),
        **constants: str | int,
    ) -> None:
        before, turn, after = parse(source)
        self.escaping = ControlStringEscaper(control_openers)
        self.trees = (
            fold_constants(before, constants),
            fold_constants(turn, constants, LOOP_VARIABLES),
            fold_constants(after, constants),
        )
        self._before, self._turn, self._after = (
            _compile_node(tree, self.escaping.escape) for tree in self.trees
        )

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        turn_offset: int = 0,
        total: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns. Return the text and its generation spans as end-exclusive code point offsets.

        `turns` may be a slice, starting at `turn_offset`, of a conversation with `total` turns. Concatenating the
        rendered slices gives the same text as rendering the whole conversation.
        """
        total = turn_offset + len(turns) if total is None else total
        state = _RenderState()
        if not turn_offset:
            self._before(state)
        for index, (role, text) in enumerate(turns, start=turn_offset + 1):
            state.variables = dict(
                zip(
                    LOOP_VARIABLES,
                    (role, text, index, total, index == 1, index == total),
                )
            )
            self._turn(state)
        if turn_offset + len(turns) == total:
            self._after(state)
        return "".join(state.pieces), state.spans
