SELECT * FROM ${country_exposure}
