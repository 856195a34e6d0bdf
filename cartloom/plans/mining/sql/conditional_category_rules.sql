SELECT condition, antecedent, consequent, n_baskets, support, confidence, lift
FROM $measured_rules
WHERE if(
    (SELECT decision FROM $holiday_gate) = 'holiday',
    condition IN ('holiday', 'non_holiday'),
    condition IN ('Verão', 'Outono', 'Inverno', 'Primavera')
)
