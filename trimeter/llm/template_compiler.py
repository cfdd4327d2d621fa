"""Constant-fold the syntax tree of a chat template and compile it to Python closures.

Loops can only iterate over input lists or lists derived from them. Unknown names, filters and methods are rejected at
compile time, unless the name is only used as the operand of ``is defined`` or ``| default``.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

from trimeter.llm.template_syntax import (
    Constant,
    Expression,
    For,
    Generation,
    If,
    Name,
    Operation,
    Print,
    Set,
    Statement,
    TemplateError,
)
from trimeter.llm.template_values import OPERATIONS, PartialList, as_text


class Output:
    """A buffer of rendered text, with the ``spans`` (in code points) that were rendered inside generation blocks.

    For a loop over a ``PartialList``, ``own`` records the start and end offsets of the text for that list's own items.
    """

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []
        self.own: list[int] = []


Renderer = Callable[[dict, Output], None]


def fold_constants(
    body: Sequence[Statement], scope: dict[str, Expression]
) -> tuple[Statement, ...]:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text literals.

    ``scope`` maps each variable to its ``Constant``, or to its own ``Name`` if the value is only known at render time.
    It is updated in place with the assignments in ``body``.
    """
    folded: list[Statement] = []
    for statement in body:
        for simplified in _fold_statement(statement, scope):
            match folded[-1:], simplified:
                case [Print(Constant(prev_text))], Print(Constant(next_text)):
                    folded[-1] = Print(Constant(prev_text + next_text))
                case _, Print(Constant("")):
                    pass
                case _:
                    folded.append(simplified)
    return tuple(folded)


def compile_renderer(body: Sequence[Statement]) -> Renderer:
    """Compile statements to a closure that takes a dictionary of variables and renders to an ``Output``."""
    renderers = list(map(_compile_statement, body))

    def render(variables: dict, output: Output) -> None:
        for renderer in renderers:
            renderer(variables, output)

    return render


def _fold_statement(
    statement: Statement, scope: dict[str, Expression]
) -> Iterator[Statement]:
    match statement:
        case Print(value):
            value = _fold_expression(value, scope)
            yield Print(
                Constant(as_text(value.value)) if isinstance(value, Constant) else value
            )
        case Set(name, value):
            value = _fold_expression(value, scope)
            scope[name] = value if isinstance(value, Constant) else Name(name)
            yield Set(name, value)
        case Generation(body):
            yield Generation(fold_constants(body, scope))
        case For(name, items, body):
            loop_scope = scope | {name: Name(name), "loop": Name("loop")}
            yield For(
                name, _fold_expression(items, scope), fold_constants(body, loop_scope)
            )
        case If(test, body, else_body):
            test = _fold_expression(test, scope)
            if isinstance(test, Constant):
                yield from fold_constants(body if test.value else else_body, scope)
            else:
                then_scope, else_scope = dict(scope), dict(scope)
                yield If(
                    test,
                    fold_constants(body, then_scope),
                    fold_constants(else_body, else_scope),
                )
                scope.update(
                    {
                        name: Name(name)
                        for name in then_scope | else_scope
                        if then_scope.get(name) is not else_scope.get(name)
                    }
                )


def _fold_expression(node: Expression, scope: Mapping[str, Expression]) -> Expression:
    match node:
        case Name(name):
            if name not in scope:
                raise TemplateError(f"the name {name!r} is not available here")
            return scope[name]
        case Operation("is defined", (Name(name),)) if not isinstance(
            scope.get(name), Name
        ):
            return Constant(name in scope)
        case Operation("|default", (Name(name), fallback)) if name not in scope:
            return _fold_expression(fallback, scope)
        case Operation(symbol, operands):
            head = [_fold_expression(operand, scope) for operand in operands[:1]]
            match symbol, head:
                case "if", [Constant(test)]:
                    return _fold_expression(operands[1 if test else 2], scope)
                case "and" | "or", [Constant(value)]:
                    return (
                        head[0]
                        if bool(value) == (symbol == "or")
                        else _fold_expression(operands[1], scope)
                    )
            node = Operation(
                symbol,
                (
                    *head,
                    *(_fold_expression(operand, scope) for operand in operands[1:]),
                ),
            )
            if symbol != "raise_exception()" and all(
                isinstance(operand, Constant) for operand in node.operands
            ):
                return Constant(_compile_expression(node)({}))
    return node


def _compile_statement(statement: Statement) -> Renderer:
    match statement:
        case Print(value):
            return _compile_print(_compile_expression(value))
        case Generation(body):
            return _compile_generation_block(compile_renderer(body))
        case Set(name, value):
            evaluate = _compile_expression(value)
            return lambda variables, _: variables.update({name: evaluate(variables)})
        case If(test, body, else_body):
            condition = _compile_expression(test)
            then = compile_renderer(body)
            orelse = compile_renderer(else_body)
            return lambda variables, output: (then if condition(variables) else orelse)(
                variables, output
            )
        case For(name, items, body):
            return _compile_for_loop(
                name, _compile_expression(items), compile_renderer(body)
            )


def _compile_for_loop(
    name: str, evaluate: Callable[[dict], object], body: Renderer
) -> Renderer:
    def render_range(
        variables: dict, output: Output, items: Sequence, start: int, end: int
    ) -> None:
        length = len(items)
        for index in range(max(start, 0), min(end, length)):
            loop_state = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index + 1 == length,
            }
            body(
                variables
                | {name: items[index], "loop": loop_state | {"length": length}},
                output,
            )

    def render(variables: dict, output: Output) -> None:
        items = evaluate(variables) or ()
        if not isinstance(items, Sequence):
            raise TemplateError(f"cannot loop over {items!r}")
        if not isinstance(items, PartialList):
            render_range(variables, output, items, 0, len(items))
            return
        # Also render the adjacent item on each side, since a control string may start or end there.
        start = items.own.start - items.places.start
        end = items.own.stop - items.places.start
        for bounds in (start - 1, start), (start, end):
            render_range(variables, output, items, *bounds)
            output.own.append(output.length)
        render_range(variables, output, items, end, end + 1)

    return render


def _compile_print(evaluate: Callable[[dict], object]) -> Renderer:
    def render(variables: dict, output: Output) -> None:
        output.parts.append(text := as_text(evaluate(variables)))
        output.length += len(text)

    return render


def _compile_generation_block(body: Renderer) -> Renderer:
    def render(variables: dict, output: Output) -> None:
        start = output.length
        n_prior_spans = len(output.spans)
        body(variables, output)
        # The outer block's span replaces the spans of any nested blocks.
        output.spans[n_prior_spans:] = [(start, output.length)]

    return render


def _compile_expression(node: Expression) -> Callable[[dict], object]:
    match node:
        case Constant(value):
            return lambda _: value
        case Name(name):
            return lambda variables: variables.get(name)
        case Operation("is defined", (Name(name),)):
            return lambda variables: name in variables
    symbol = node.symbol
    match symbol, list(map(_compile_expression, node.operands)):
        case "and", [left, right]:
            return lambda variables: left(variables) and right(variables)
        case "or", [left, right]:
            return lambda variables: left(variables) or right(variables)
        case "if", [test, then, orelse]:
            return lambda variables: (
                then(variables) if test(variables) else orelse(variables)
            )
        case "is defined", [operand]:
            return lambda variables: operand(variables) is not None
        case _, operands if symbol in OPERATIONS:
            return _compile_operation(symbol, operands)
    raise TemplateError(f"the sandbox does not offer {symbol!r}")


def _compile_operation(
    symbol: str, operands: list[Callable[[dict], object]]
) -> Callable[[dict], object]:
    function = OPERATIONS[symbol]

    def evaluate(variables: dict) -> object:
        try:
            return function(*[operand(variables) for operand in operands])
        except TemplateError:
            raise
        except (KeyError, TypeError, ValueError, ZeroDivisionError) as error:
            raise TemplateError(f"cannot apply {symbol!r}: {error}") from error

    return evaluate
