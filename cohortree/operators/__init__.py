"""DataFrame operators: tree building, pruning, hierarchy views, export, matching, case preparation and triage."""
