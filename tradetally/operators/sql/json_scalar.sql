SELECT ident, raw_symbol, amount_text FROM ${event_members}
