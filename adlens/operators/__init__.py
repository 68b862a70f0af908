"""DataFrame-to-DataFrame operators: reports, filters, lookups, taggers, profiles, graph, identity, geo."""
