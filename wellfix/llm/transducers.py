"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

# (output symbol, weight, next state)
Arc = tuple[str, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """Transition table with each state's outgoing arcs by input symbol and its final flag. The start state is 0."""

    arcs: Sequence[dict[str, list[Arc]]]
    is_final: Sequence[bool]

    @classmethod
    def from_rule(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        transition_fn: Callable[[Hashable, str], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ) -> "Transducer":
        """Build a transducer from the states reachable from `start` through `transition_fn`."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({symbol: [] for symbol in alphabet})
            for symbol, outgoing_arcs in arcs[-1].items():
                for output, weight, target in transition_fn(state, symbol):
                    if target not in state_ids:
                        state_ids[target] = len(states)
                        states.append(target)
                    outgoing_arcs.append((output, weight, state_ids[target]))
        return cls(arcs, [is_final(state) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that applies this transducer, then `other` to its output."""

        def compose_arcs(states: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for intermediate, weight, target in self.arcs[states[0]][symbol]:
                for output, other_weight, other_target in other.arcs[states[1]].get(
                    intermediate, ()
                ):
                    yield output, weight * other_weight, (target, other_target)

        def both_final(states: tuple[int, int]) -> bool:
            return self.is_final[states[0]] and other.is_final[states[1]]

        return Transducer.from_rule(self.arcs[0], (0, 0), compose_arcs, both_final)

    def weigh(self, symbols: Iterable[tuple[str, float]]) -> float:
        """Return the total weight of all accepting paths. A symbol's weight applies only on arcs that rewrite it."""
        state_weights = {0: 1.0}
        for symbol, symbol_weight in symbols:
            previous_weights, state_weights = state_weights, defaultdict(float)
            for state, path_weight in previous_weights.items():
                for output, weight, target in self.arcs[state][symbol]:
                    state_weights[target] += (
                        path_weight
                        * weight
                        * (1 if output == symbol else symbol_weight)
                    )
        return sum(
            (weight for state, weight in state_weights.items() if self.is_final[state]),
            0.0,
        )
