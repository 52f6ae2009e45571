SELECT ident, amount_text, number FROM ${event_members}
