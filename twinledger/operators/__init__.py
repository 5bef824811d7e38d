"""DataFrame operators: filters, star join, aggregation, alignment and analyses."""
