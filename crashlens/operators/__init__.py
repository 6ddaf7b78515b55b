"""DataFrame-to-DataFrame operators: filters, aggregates, rankings, reports."""
