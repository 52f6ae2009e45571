SELECT ident, ts, date FROM ${event_members}
