"""DataFrame operators: file layout, positions, matching, totals, quotes."""
