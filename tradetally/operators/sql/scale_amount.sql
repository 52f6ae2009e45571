SELECT ident, raw_symbol, amount_text, amount FROM ${event_amounts}
