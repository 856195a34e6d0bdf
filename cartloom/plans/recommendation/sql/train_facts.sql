SELECT * FROM $facts WHERE orderdate < DATE '2018-04-01'
