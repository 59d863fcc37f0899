SELECT * FROM repeated_cards
