SELECT ident, raw_symbol, symbol FROM ${event_amounts}
