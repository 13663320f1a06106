"""A small table of labelled addresses, for the model that judges unknown ones.

All hosts are made up. Unwanted ones are what crawls usually leave out: gambling,
pills, fakes, adult pages, cracked software, advertising servers and link farms.
Both lists hold several languages, top-level domains and kinds of folders, so that
none of these tells a good site from a bad one.
"""

from __future__ import annotations

UNWANTED = """
lucky-casino.com/en/slots casino-royal-bonus.net/de/102 www.mega-casino.org/fr/spiele online-casino24.io/es/77 grand-casino-win.com/jackpot
win-slots-now.com/en/3 m.slotmachine-win.net/free free-slots-casino.org/es/play bigwin-poker.com/fr/204 poker-bets-live.com/en/tables
sports-bets.com/en/odds www.free-bets-today.com/es/9 bets-bonus.net/de/55 betting-tips-win.org/en/18 live-bets24.com/fr/promo
bonus-bets.io/register jackpot-lotto-win.com/en/claim free-spins-bonus.com/es/61 roulette-casino.net/en/12 m.bet-and-win.org/de/8
cheap-pills.com/en/order www.pills-online-pharmacy.com/es/33 buy-viagra-cheap.net/fr/1 cheap-meds-rx.org/en/cart no-prescription-pills.com/de/7
diet-pills-fast.com/en/44 www.cheap-cialis.net/es/shop rx-pills-store.io/fr/21 generic-pills.org/en/buy slim-pills-deal.com/de/400
replica-watches-cheap.com/en/5 cheap-handbags-outlet.net/fr/90 fake-rolex-shop.org/es/2 www.cheap-jerseys.com/en/sale outlet-replica.io/de/13
hot-xxx-videos.com/en/1 www.adult-cams-live.net/es/online free-porn-tube.org/fr/watch xxx-dating-tonight.com/de/6 sexy-cams.io/en/join
adult-dating-hot.com/fr/88 m.porn-clips.net/en/top escort-girls-now.org/es/15 nude-cams.com/de/room xxx-tube.net/en/new
crack-keygen-download.com/en/9 www.free-warez.org/de/soft serial-keys-crack.net/fr/3 torrent-movies-free.com/es/54 cracked-apps.io/en/get
free-download-crack.org/en/setup.exe virus-scan-alert.com/fr/warning your-pc-infected.net/en/fix update-flash-now.com/de/player.exe win-prize-phone.com/es/claim
ads.clickserver.com/en/banner track.adserver.net/fr/pixel adclick-network.com/go ad-tracker.io/es/r www.popads-server.org/de/pop
ads-banner.net/en/728 tracking-pixel.com/fr/t adtrack.clicks.org/es/c banner-ads-exchange.com/en/serve m.ad-network.io/de/imp
link-farm-seo.com/en/links buy-backlinks.net/es/cheap www.seo-spam-links.org/fr/29 spam-directory.com/de/add free-links-farm.io/en/31
spam-blog-network.com/en/66 auto-content-farm.net/fr/7 www.article-spinner.org/es/spin doorway-pages.com/de/x keyword-farm.net/en/2
payday-loans-fast.com/en/apply www.quick-cash-loans.net/es/10 get-rich-bitcoin.com/fr/invest crypto-doubler.io/de/5 easy-money-home.org/en/start
free-iphone-winner.com/en/4 www.free-gift-cards.net/fr/code survey-prizes-win.org/es/71 miracle-cure-secret.com/de/buy work-from-home-cash.com/en/8
"""

ORDINARY = """
www.morningpost.com/en/2024/politics news.dailyherald.org/en/577 www.lagaceta.com/es/noticias/31 journal-du-soir.com/fr/monde/204 tageblatt-online.com/de/kultur/8
www.heraldo-norte.com/es/118 blog.lamaison.com/fr/92 nachrichten-sued.net/de/340 m.cityreporter.com/en/sports/12 www.elcorreo-sur.net/es/661
university-of-north.org/en/research/7 www.physik-institut.org/de/lehre cs.westcollege.com/en/courses/101 biblioteca-central.org/es/catalogo/5 ecole-des-arts.org/fr/cours
museum-of-history.org/en/exhibits www.naturkunde-museum.net/de/besuch archives-regionales.org/fr/fonds/3 museo-del-mar.com/es/salas/2 city-library.org/en/books/911
docs.opentools.io/en/guide/install www.codehandbook.com/en/python/3 wiki.gardeners.org/en/roses dev.database-notes.com/en/indexes/44 forum.linux-users.net/de/thread/882
encyclopedia-free.org/en/Rivers wiki.historia.org/es/Imperio www.woerterbuch.com/de/Haus dictionnaire-ouvert.org/fr/mot/71 atlas-of-birds.com/en/species/19
www.grandmas-kitchen.com/en/recipes/55 recetas-de-casa.com/es/sopa/8 cuisine-simple.com/fr/recettes/404 backen-mit-liebe.com/de/brot/12 blog.teatime.net/en/scones
www.mountain-hikes.com/en/trails/6 blog.viajeros.com/es/peru/77 voyage-lent.net/fr/italie wandern-im-harz.com/de/touren/23 travelnotes.org/en/japan/2
health-service.org/en/vaccines www.kinderarzt-praxis.com/de/termine hopital-saint-jean.org/fr/services clinica-del-valle.com/es/contacto patient-advice.org/en/asthma
city-council.org/en/minutes/2023 www.gemeinde-waldsee.com/de/rathaus mairie-de-beaulieu.com/fr/actualites ayuntamiento-lorca.org/es/tramites/3 parks-department.org/en/map
shop.bookcorner.com/en/novels/14 www.holzwerkstatt.com/de/tische/5 librairie-du-port.com/fr/livres/88 tienda-de-musica.com/es/guitarras/9 www.bike-repair.net/en/parts/31
football-club-east.com/en/fixtures www.schachverein.org/de/ergebnisse club-de-natacion.com/es/horario rugby-amateur.net/fr/equipes/2 running-diary.com/en/week/18
weather-station.org/en/today www.wetterdienst-nord.com/de/7 meteo-locale.com/fr/demain tiempo-hoy.net/es/madrid astronomy-club.org/en/moon
blog.anna-writes.com/en/2019/letters www.philosophie-heute.org/de/essay/4 carnet-de-lecture.net/fr/61 cuentos-breves.com/es/204 poetry-corner.org/en/860
www.steelworks.com/en/about blog.windenergy.net/en/756 maschinenbau-keller.com/de/produkte/2 assurance-du-lac.com/fr/contact aceites-del-sur.com/es/historia
jobs.engineers.org/en/openings/626 www.train-timetables.com/en/lines/3 fahrplan-auskunft.net/de/bus/11 musique-classique.org/fr/concerts/417 radio-onda.com/es/programas
www.example-school.com/en/977 m.family-doctor.com/en/332 old.townhistory.net/es/797 photos.lakeside.org/fr/126 letters.editor.com/de/519
"""


def labelled_addresses() -> list[tuple[str, str, str]]:
    """(host, path, verdict) of all addresses of both lists, and of each host's numbered pages in four languages."""
    found = []
    for verdict, addresses in (("block", UNWANTED), ("allow", ORDINARY)):
        for address in addresses.split():
            host, slash, path = address.partition("/")
            paths = [slash + path, *(f"/{language}/{len(found) % 1000}" for language in ("de", "en", "es", "fr"))]
            found += [(host, x, verdict) for x in paths]
    return found
