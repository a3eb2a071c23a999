SELECT symbol_a, symbol_b, overlap, correlation FROM pairs WHERE overlap >= 3
