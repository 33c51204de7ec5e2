"""Reusable DataFrame operators: validity rules, counting and ranking, size-checked joins, the
frequent-item sketch and materialising small intermediate results."""
