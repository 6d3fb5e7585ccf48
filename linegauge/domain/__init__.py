"""Domain model for the production line: feeds, rules, events, features and training sets."""
