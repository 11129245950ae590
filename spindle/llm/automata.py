"""Probabilistic automata inferred from example strings."""

from __future__ import annotations

from math import log, log2, sqrt

#: Chance of calling two equal states different; smaller values merge more.
DIFFERENT = 0.05
END = ""


class State:
    """How often strings ended here or went on, and where to."""

    def __init__(self) -> None:
        self.ends, self.next, self.used = 0, {}, {}

    @property
    def seen(self) -> int:
        return self.ends + sum(self.used.values())


def prefix_tree(strings: list[str]) -> State:
    root = State()
    for s in strings:
        state = root
        for c in s:
            state.used[c] = state.used.get(c, 0) + 1
            state = state.next.setdefault(c, State())
        state.ends += 1
    return root


def alike(a: State, b: State) -> bool:
    """Whether two states, and all that follow them, agree within Hoeffding's bound."""
    bound = sqrt(0.5 * log(2 / DIFFERENT))
    open_pairs = [(a, b)]
    while open_pairs:
        a, b = open_pairs.pop()
        n, m = a.seen, b.seen
        if not n or not m:
            continue
        slack = bound * (1 / sqrt(n) + 1 / sqrt(m))
        if abs(a.ends / n - b.ends / m) > slack:
            return False
        for c in a.used.keys() | b.used.keys():
            if abs(a.used.get(c, 0) / n - b.used.get(c, 0) / m) > slack:
                return False
            if c in a.next and c in b.next:
                open_pairs.append((a.next[c], b.next[c]))
    return True


def fold(into: State, tree: State) -> None:
    """Add the counts of ``tree`` to ``into`` and to the states that follow it."""
    pairs = [(into, tree)]
    while pairs:
        a, b = pairs.pop()
        a.ends += b.ends
        for c, n in b.used.items():
            a.used[c] = a.used.get(c, 0) + n
            if c in a.next:
                pairs.append((a.next[c], b.next[c]))
            else:
                a.next[c] = b.next[c]


class Automaton:
    """Transitions with log2 probabilities: ``steps[state][character] = (state, log2 p)``; ``END`` closes a string."""

    def __init__(self, strings: list[str]):
        """Merge every state of the prefix tree with the first kept state that behaves alike."""
        root = prefix_tree(strings)
        kept, waiting = [root], [(root, c) for c in sorted(root.next)]
        while waiting:
            parent, c = waiting.pop(0)
            state = parent.next[c]
            if any(state is k for k in kept):
                continue
            twin = next((k for k in kept if alike(k, state)), None)
            if twin is None:
                kept.append(state)
                waiting += [(state, d) for d in sorted(state.next)]
            else:
                parent.next[c] = twin
                fold(twin, state)
                known = {(id(p), d) for p, d in waiting}
                waiting += [(k, d) for k in kept for d in sorted(k.next)
                            if (id(k), d) not in known and not any(k.next[d] is q for q in kept)]
        number = {id(k): i for i, k in enumerate(kept)}
        self.steps = [{c: (number[id(k.next[c])], log2(n / k.seen)) for c, n in k.used.items()} for k in kept]
        for k, step in zip(kept, self.steps):
            if k.ends:
                step[END] = (0, log2(k.ends / k.seen))

    def likelihood(self, string: str) -> float:
        """Mean log2 probability per character, minus infinity if the automaton can't produce the string."""
        state, total = 0, 0.0
        for c in string:
            step = self.steps[state].get(c)
            if step is None:
                return float("-inf")
            state, total = step[0], total + step[1]
        return total / max(1, len(string)) if END in self.steps[state] else float("-inf")
